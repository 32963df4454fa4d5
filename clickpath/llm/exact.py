"""Exact deduplication that keeps very frequent texts out of the shuffle.

Each text is reduced to the SHA-256 digest of its normalised form. A sketch of
frequent items (Misra-Gries counters, fixed in number) proposes digests that may
be very common. Their exact groups are aggregated with map-side combining, and
this table, which never has more rows than the sketch has counters, is broadcast:
copies of a common text find their winner without moving. All other digests are
rare by the sketch's guarantee, so an ordinary shuffle spreads them evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.session import stage_table

BLANKS = r"[\x20\x09-\x0D]+"

# Counters of the sketch. A digest with more than about rows / COUNTERS copies is
# always among them, and at most COUNTERS winners are broadcast (under 1 MB).
COUNTERS = 4096


def text_digest(text: Column) -> Column:
    """SHA-256 of a text (NULL: empty) with every run of ASCII white space made one space."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " "), 256))


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Digests that may be frequent: at most `counters` rows, none of the truly frequent ones missing."""
    sketch = digests.select(
        F.expr(f"approx_top_k(hex(digest), {counters // 2}, {counters})").alias("top")
    )
    return sketch.select(F.explode("top").alias("t")).where("t.count > 1").select(F.unhex("t.item").alias("digest"))


def exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """One row per document: the row that stays for its text, and whether it is this one.

    Needs columns doc_id (unique) and text; others are ignored. Of equal texts the
    smallest doc_id stays. NULL texts equal empty ones. Returns doc_id, keep_id,
    group_size, kept, text_sha256.
    """
    digests = stage_table(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "text-digests")
    winner = [F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    candidates = frequent_digests(digests, counters)
    # Verified winners: exact sizes for the sketch's candidates only.
    heavy = stage_table(
        digests.join(F.broadcast(candidates), "digest", "left_semi").groupBy("digest").agg(*winner).where("group_size > 1"),
        "frequent-texts",
    )
    common = digests.join(F.broadcast(heavy), "digest")
    same = Window.partitionBy("digest")
    rare = digests.join(F.broadcast(heavy), "digest", "left_anti").select(
        "digest", "doc_id",
        F.min("doc_id").over(same).alias("keep_id"), F.count(F.lit(1)).over(same).alias("group_size"),
    )
    return common.select(*rare.columns).unionAll(rare).select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every text of the `documents` table."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))

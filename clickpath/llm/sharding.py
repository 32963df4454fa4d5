"""Shards of equal row counts that keep linked documents together.

Balanced label propagation. Documents start in one order in which those of a link
follow each other, cut into shards of equal size. In each round, documents that
share a link count their shards, and each wishes to be where most of its neighbours
are. Shards never change their size: a document moves by swapping places with one
that wishes to go the other way, or with one without links. A shard that one link
fills takes no more of it, so a link of any size ends in about as few shards as it
needs. Rounds go on while fewer pairs of linked documents are apart.

Votes are counted per link and shard before they are joined back, so a link of any
size costs one row per shard.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators.ordered import ordered_scan
from clickpath.session import stage_table

SHARDS, ROUNDS = 16, 8
# Stands for the wish of documents without links, which may go anywhere.
ANYWHERE = -1


def planned_swaps(wishes: dict[tuple[int, int], int]) -> list[tuple[int, int, int, int, int, int]]:
    """Which documents swap places, from how many in each shard wish to be in each other one.

    Rows (shard, wish, after, until, to, shift): of the documents in `shard` with that wish, those ranked above
    `after` and up to `until` go to `to`; the one of rank r swaps with the one numbered r + shift on the way back.
    """
    free = {s: n for (s, to), n in wishes.items() if to == ANYWHERE}
    used = dict.fromkeys(free, 0)
    moves = {k: n for k, n in wishes.items() if k[1] != ANYWHERE}
    plan = []
    for (shard, to), n in sorted(moves.items(), key=lambda m: (-m[1], m[0])):
        back = moves.get((to, shard), 0)
        both = min(n, back)
        extra = min(n - both, free.get(to, 0) - used.get(to, 0))
        if both + extra:
            plan.append((shard, to, 0, both + extra, to, 0))
        if extra:
            plan.append((to, ANYWHERE, used[to], used[to] + extra, shard, both - used[to]))
            used[to] += extra
    return plan


def _numbers(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _started(docs: DataFrame, links: DataFrame, quotas: list[int]) -> DataFrame:
    """Shard and slot of every document in an order that keeps links together; documents without links lie between them."""
    group = links.groupBy("doc_id").agg(F.min("link").alias("link"))
    order = [F.col("key"), F.col("doc_id")]
    keyed = docs.select("doc_id").join(group, "doc_id", "left").select(
        "doc_id", F.xxhash64(F.coalesce("link", "doc_id")).alias("key"), F.lit(0).alias("all")
    )
    ends = list(accumulate(quotas))
    shard = F.size(F.filter(_numbers(ends), lambda end: end < F.col("place")))
    numbered = ordered_scan(keyed, ["all"], order, row_number="place").select("doc_id", "place", shard.cast("int").alias("shard"))
    start = F.element_at(_numbers([0, *ends]), F.col("shard") + 1)
    return stage_table(numbered.select("doc_id", "shard", (F.col("place") - 1 - start).cast("long").alias("slot")), "first-places")


def _counted(placed: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links with their documents' shards, and how many documents each link has in each shard (`here`) and in all."""
    members = stage_table(links.join(placed.select("doc_id", "shard"), "doc_id"), "members")
    here = members.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("here"))
    votes = here.groupBy("link").agg(  # one entry per shard at most
        F.sum("here").alias("total"), F.collect_list(F.struct("shard", "here")).alias("votes")
    )
    return members, stage_table(votes.select("link", "total", "votes", F.explode("votes").alias("own")).select("link", "own.*", "total", "votes"), "votes")


def _wishes(members: DataFrame, counts: DataFrame, quota: int) -> DataFrame:
    """For every linked document the shard most of its neighbours (and itself) are in, shards that one link fills left out."""
    open_votes = F.filter("votes", lambda v: (v["here"] < quota) | (v["shard"] == F.col("shard")))
    counted = (
        members.join(counts.select("link", "shard", open_votes.alias("votes")), ["link", "shard"])  # a large link is split by shard
        .select("doc_id", "link", F.explode("votes").alias("vote"))
        .groupBy("doc_id", "vote.shard").agg(F.sum("vote.here").alias("votes"), F.min("link").alias("link"))
    )
    # Ties fall differently for each link, else low shards would win them all.
    strength = F.struct("votes", F.xxhash64("link", "shard"))
    return counted.groupBy("doc_id").agg(F.max_by("shard", strength).alias("wish"), F.min("link").alias("link"))


def _swapped(placed: DataFrame, wishes: DataFrame) -> DataFrame | None:
    """Everyone's place after this round's swaps; None if nobody can move."""
    wish = F.coalesce("wish", F.lit(ANYWHERE)).alias("wish")
    willing = placed.join(wishes, "doc_id", "left").select("doc_id", "shard", "slot", wish, F.coalesce("link", F.lit(0)).alias("link"))
    ranked = stage_table(
        ordered_scan(willing.where("wish != shard"), ["shard", "wish"], [F.col("link"), F.col("doc_id")], row_number="rank"), "willing"
    )
    sizes = ranked.groupBy("shard", "wish").count().collect()  # a row per pair of shards at most
    plan = planned_swaps({(r["shard"], r["wish"]): r["count"] for r in sizes})
    if not plan:
        return None
    table = placed.sparkSession.createDataFrame(plan, "shard int, wish int, after long, until long, to int, shift long")
    moving = stage_table(
        ranked.join(F.broadcast(table), ["shard", "wish"]).where("rank > after and rank <= until")
        .select("doc_id", "shard", "slot", "to", (F.col("rank") + F.col("shift")).alias("number")),
        "moving",
    )
    places = moving.select(F.col("shard").alias("to"), F.col("to").alias("shard"), "number", F.col("slot").alias("new_slot"))
    moved = moving.drop("slot").join(places, ["shard", "to", "number"]).select("doc_id", "to", "new_slot")
    return stage_table(placed.join(moved, "doc_id", "left").select(
        "doc_id", F.coalesce("to", "shard").alias("shard"), F.coalesce("new_slot", "slot").alias("slot")
    ), "placed")


def balanced_shards(docs: DataFrame, links: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Put every document into a shard; shard sizes differ by one row at most.

    docs: doc_id (unique). links: doc_id, link (long); documents with the same
    link should stay together. A document may have several links or none; NULL
    links and links of unknown documents are ignored. Links are parted where they
    are larger than a shard, or where too few documents could make room. Returns
    doc_id, shard (from 0), slot (gapless from 0 in each shard) and apart: how
    many documents that share a link with it are in other shards. Half the sum
    of `apart` is the number of cut edges.
    """
    total = docs.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    links = stage_table(links.where("link is not null").select("doc_id", "link").distinct(), "links")
    placed = _started(docs, links, quotas)
    members, counts = _counted(placed, links)
    cut = F.sum(F.col("here") * (F.col("total") - F.col("here")))
    least = counts.agg(cut).first()[0] or 0
    for _ in range(rounds):
        tried = _swapped(placed, _wishes(members, counts, quotas[-1])) if least else None
        if tried is None:
            break
        counted = _counted(tried, links)
        now = counted[1].agg(cut).first()[0]
        if now >= least:
            break
        placed, (members, counts), least = tried, counted, now
    apart = counts.where("here < total").select("link", "shard", (F.col("total") - F.col("here")).alias("apart"))
    apart = members.join(apart, ["link", "shard"]).groupBy("doc_id").agg(F.sum("apart").alias("apart"))
    return placed.join(apart, "doc_id", "left").withColumn("apart", F.coalesce("apart", F.lit(0)))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The `documents` table in 16 shards of equal row counts, equal texts together where a shard can hold them.

    A NULL text has no bytes and equals an empty one. Returns doc_id, size (bytes
    plus one), text_crc32, law, shard, slot, grown_shard (always NULL: shards are
    not chosen by key) and apart: equal texts that lie in other shards.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    facts = stage_table(
        docs.select(
            "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("link"),
        ),
        "document-facts",
    )
    shared = facts.groupBy("link").count().where("count > 1")
    links = stage_table(facts.select("doc_id", "link").join(shared.select("link"), "link"), "equal-texts")
    placed = balanced_shards(facts.select("doc_id"), links.select("doc_id", "link"))
    return facts.join(placed, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "apart",
    )

"""Benchmark passages in training documents, found with spaced seeds.

A spaced seed hashes the words at fixed places of a short window and ignores the
others, so one substituted word only hides a passage from the seeds that look at
it. Seeds of all documents are tested against a bitmap of the benchmark's seeds
(its size is fixed, so it can be broadcast whatever the benchmark holds); the few
that pass are joined with the benchmark's seeds, and the words around each hit
are aligned and compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.textblocks import mix, text_blocks, words
from clickpath.session import stage_table

# Word places each seed looks at. Whatever words of a passage of up to 22 words are changed, one of them fits
# between the changes as long as the passage still counts as an overlap.
SEEDS = (
    (0, 1, 2, 3, 4, 5, 6, 7), (0, 1, 2, 4, 7, 8, 9), (0, 1, 2, 7, 10, 11, 12), (0, 1, 2, 4, 5, 8, 10),
    (0, 3, 5, 6, 7, 8, 9), (0, 1, 2, 3, 4, 7, 11),
)
SPAN = 13
# Equal words in place that make an overlap, and how many of them each differing
# word needs: at least four in five words of an overlap are equal.
MIN_EQUAL, EQUAL_PER_CHANGE = 13, 4
# The bitmap has 2**26 bits (8 MB).
FILTER_BITS = 26
# Documents are scanned in blocks of this size, since a scan holds several numbers per byte.
SCAN_BYTES = 1 << 20
# Words kept on either side of a hit for the comparison.
MARGIN = 64


def _seed_hashes(hashes: np.ndarray, number: int) -> np.ndarray:
    """Hash of one seed at every place of a run of words where it fits."""
    n = max(0, len(hashes) - SEEDS[number][-1])
    h = np.full(n, number, dtype=np.uint64)
    for place in SEEDS[number]:
        h = mix(h * np.uint64(0x9E3779B97F4A7C15) + hashes[place : place + n])
    return h


def _seeds(hashes: np.ndarray, bits: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Seed hashes and their places in a run of words: all of them, or those that pass the bitmap `bits`.

    One seed is hashed and tested at a time, so memory does not grow with their number.
    """
    found, places = [], []
    for number in range(len(SEEDS)):
        h = _seed_hashes(hashes, number)
        at = np.arange(len(h))
        if bits is not None:
            slot = h & np.uint64((1 << FILTER_BITS) - 1)
            at = np.flatnonzero((bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1)
            h = h[at]
        found.append(h)
        places.append(at)
    return np.concatenate(found), np.concatenate(places)


def _item_seeds(batches):
    for batch in batches:
        rows = {"item_id": [], "seeds": [], "places": [], "words": []}
        for block in text_blocks(batch.column("text")):
            found = words(block, lower=True)
            for d in range(len(block)):
                item = found.hashes[found.first[d] : found.first[d + 1]]
                seeds, places = _seeds(item)
                rows["item_id"].append(batch.column("item_id")[block.first + d].as_py())
                rows["seeds"].append(seeds.view(np.int64))
                rows["places"].append(places.astype(np.int32))
                rows["words"].append(item.view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(rows["item_id"], type=pa.int64()),
                pa.array(rows["seeds"], type=pa.list_(pa.int64())),
                pa.array(rows["places"], type=pa.list_(pa.int32())),
                pa.array(rows["words"], type=pa.list_(pa.int64())),
            ],
            names=["item_id", "seeds", "places", "item_words"],
        )


def _document_runs(bitmap):
    """Stretches of words around seeds that pass the bitmap."""

    def run(batches):
        bits = bitmap.value
        for batch in batches:
            ids = batch.column("doc_id")
            rows = {"doc_id": [], "first_word": [], "seeds": [], "places": [], "words": []}
            for block in text_blocks(batch.column("text"), SCAN_BYTES):
                found = words(block, lower=True)
                seeds, at = _seeds(found.hashes, bits)
                order = np.argsort(at, kind="stable")
                at, seeds = at[order], seeds[order]
                document = np.searchsorted(found.first, at, side="right") - 1
                cuts = np.flatnonzero((np.diff(at) > MARGIN) | (np.diff(document) > 0)) + 1
                for hits in np.split(np.arange(len(at)), cuts) if len(at) else ():
                    d = document[hits[0]]
                    low = max(at[hits[0]] - MARGIN, found.first[d])
                    high = min(at[hits[-1]] + MARGIN + SPAN, found.first[d + 1])
                    rows["doc_id"].append(ids[block.first + int(d)].as_py())
                    rows["first_word"].append(int(low - found.first[d]))
                    rows["seeds"].append(seeds[hits].view(np.int64))
                    rows["places"].append((at[hits] - low).astype(np.int32))
                    rows["words"].append(found.hashes[low:high].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(rows["doc_id"], type=pa.int64()),
                    pa.array(rows["first_word"], type=pa.int64()),
                    pa.array(rows["seeds"], type=pa.list_(pa.int64())),
                    pa.array(rows["places"], type=pa.list_(pa.int32())),
                    pa.array(rows["words"], type=pa.list_(pa.int64())),
                ],
                names=["doc_id", "first_word", "seeds", "places", "words"],
            )

    return run


def longest_overlap(equal: np.ndarray, least: int) -> tuple[int, int, int]:
    """Start, end and equal words of the longest stretch that counts as an overlap; zeros if there is none.

    It starts and ends with equal words, has at least `least` of them, and at
    least EQUAL_PER_CHANGE for each differing word.
    """
    places = np.flatnonzero(equal)
    if len(places) < max(least, 1):
        return 0, 0, 0
    number = np.arange(len(places))
    # From equal word i to equal word j there are enough equal ones if balance[j] + 1 >= balance[i].
    balance = (EQUAL_PER_CHANGE + 1) * number - EQUAL_PER_CHANGE * places
    ahead = np.maximum.accumulate(balance[::-1])
    last = len(places) - 1 - np.searchsorted(ahead, balance - 1)
    lengths = np.where(last - number + 1 >= least, places[last] - places + 1, 0)
    i = int(np.argmax(lengths))
    if not lengths[i]:
        return 0, 0, 0
    return int(places[i]), int(places[last[i]]) + 1, int(last[i]) - i + 1


def _overlaps(batches):
    for batch in batches:
        rows = []
        columns = (batch.column(c) for c in ("doc_id", "item_id", "first_word", "shift", "words", "item_words"))
        for doc, item, first, shift, text, passage in zip(*columns, strict=True):
            x, y, shift = text.values.to_numpy(), passage.values.to_numpy(), shift.as_py()
            low, high = max(0, -shift), min(len(y), len(x) - shift)
            start, end, equal = longest_overlap(x[low + shift : high + shift] == y[low:high], min(MIN_EQUAL, len(y)))
            if equal:
                rows.append((doc.as_py(), item.as_py(), first.as_py() + low + shift + start, end - start, equal))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, type=pa.int64()) for c in columns], names=["doc_id", "item_id", "start_word", "n_words", "n_equal"]
        )


def find_benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it repeats, with the longest repeated stretch.

    Needs columns doc_id, text and item_id, text; others are ignored. Words are
    split at ASCII white space after folding A-Z. A repeat has at least 13 equal
    words in place and at most one differing word to four equal ones. Items of
    fewer than eight words, and NULL or empty texts, match nothing. Returns
    doc_id, item_id, start_word, n_words, n_equal; documents without overlap
    have no row.
    """
    spark = docs.sparkSession
    items = stage_table(
        benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
        .where("item_id is not null")
        .mapInArrow(_item_seeds, "item_id long, seeds array<long>, places array<int>, item_words array<long>"),
        "benchmark-seeds",
    )
    seeds = items.select("item_id", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        "item_id", F.col("s.seeds").alias("seed"), F.col("s.places").alias("item_place")
    )
    slot = F.col("seed").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1  # Spark numbers bitmap places from 1
    slices = seeds.groupBy(F.bitmap_bucket_number(slot).alias("slice")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    for number, part in slices.collect():  # 4 KB each, 8 MB in all
        bits[(number - 1) * len(part) : number * len(part)] = np.frombuffer(part, dtype=np.uint8)
    bitmap = spark.sparkContext.broadcast(bits)

    runs = stage_table(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            _document_runs(bitmap), "doc_id long, first_word long, seeds array<long>, places array<int>, words array<long>"
        ),
        "seed-hits",
    )
    aligned = (
        runs.select("doc_id", "first_word", F.explode(F.arrays_zip("seeds", "places")).alias("s"))
        .select("doc_id", "first_word", F.col("s.seeds").alias("seed"), F.col("s.places").alias("place"))
        .join(seeds, "seed")
        .select("doc_id", "first_word", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
        .distinct()
    )
    found = (
        aligned.join(runs.select("doc_id", "first_word", "words"), ["doc_id", "first_word"])
        .join(items.select("item_id", "item_words"), "item_id")
        .mapInArrow(_overlaps, "doc_id long, item_id long, start_word long, n_words long, n_equal long")
    )
    longest = F.max_by(F.struct("start_word", "n_words", "n_equal"), F.struct("n_words", "n_equal", -F.col("start_word"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(longest).select("doc_id", "item_id", "best.*")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of the `benchmark` table that documents of the `documents` table repeat."""
    return find_benchmark_overlaps(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )

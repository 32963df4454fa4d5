"""Remove byte strings that an earlier document already holds, by sorting suffixes.

Only suffixes that can repeat are sorted: those whose window of `LENGTH` bytes
picks an anchor (see `anchors`) that occurs twice. Suffixes with the same anchor
meet in one sorted partition. There they are sorted by their first `LENGTH` bytes.
Neighbours that agree in all of them form a class, and every member from a later
document than the first is removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.anchors import keep_likely, repeated_rows, spread_repeats, window_anchors
from clickpath.llm.steps import finished_step
from clickpath.llm.textblocks import mix, prefix_hashes, substring_hashes, text_blocks
from clickpath.session import stage_table

LENGTH = 50
GRAM = 20


def _anchored(block, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, place, first and last window start, and document of every anchor of a block."""
    n = len(block.data)
    if n < length:
        return (np.zeros(0, dtype=np.int64),) * 5
    at = np.arange(n - GRAM + 1)
    grams = mix(substring_hashes(prefix_hashes(block.data), at, at + GRAM))
    ends = np.repeat(block.offsets[1:], np.diff(block.offsets))
    place, first, last = window_anchors(grams, length - GRAM + 1, np.arange(n) + length <= ends)
    return grams[place].view(np.int64), place, first, last, np.searchsorted(block.offsets, first, side="right") - 1


def _anchors(length: int):
    def run(batches):
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                anchor, place, _, _, document = _anchored(block, length)
                anchor, known = spread_repeats(anchor.view(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor.view(np.int64)),
                        pa.array(known),
                        batch.column("doc_id").take(pa.array(document + block.first)),
                        pa.array((place - block.offsets[document]).astype(np.int32)),
                    ],
                    names=["anchor", "known", "doc_id", "place"],
                )

    return run


def _suffixes(length: int):
    """The text around each repeated anchor: all windows that picked it.

    Where an earlier document of the same block has the same text there, all these windows are known to
    repeat. Such a row goes anywhere and without its text, so a passage that many documents share
    costs one row with text per block.
    """

    def run(batches):
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                anchor, place, first, last, document = _anchored(block, length)
                listed = [v.values.to_numpy() for v in batch.column("places").slice(block.first, len(block))]
                wanted = np.concatenate([v + at for v, at in zip(listed, block.offsets[:-1], strict=True)])
                keep = np.isin(place, wanted)
                anchor, place, first, last, document = (v[keep] for v in (anchor, place, first, last, document))
                size = last + length - first
                doc_id = batch.column("doc_id").to_numpy()[document + block.first]
                whole = substring_hashes(prefix_hashes(block.data), first, last + length)
                kind, of = np.unique(_surroundings(anchor, whole, size, place - first), return_inverse=True)
                earliest = np.full(len(kind), np.iinfo(np.int64).max)
                np.minimum.at(earliest, of, doc_id)
                known = np.where(doc_id > earliest[of], size - length + 1, 0)
                anchor = np.where(known > 0, mix(whole + mix(np.arange(len(of), dtype=np.uint64))).view(np.int64), anchor)
                size = np.where(known > 0, 0, size)
                offsets = np.concatenate([[0], np.cumsum(size)])
                data = block.data[np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], size)]
                text = pa.Array.from_buffers(
                    pa.binary(), len(size), [None, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor),
                        pa.array(doc_id),
                        pa.array((first - block.offsets[document]).astype(np.int32)),
                        pa.array((place - first).astype(np.int32)),
                        pa.array(known.astype(np.int32)),
                        text,
                    ],
                    names=["anchor", "doc_id", "start", "before", "known", "text"],
                )

    return run


def _surroundings(anchor: np.ndarray, text: np.ndarray, size: np.ndarray, before: np.ndarray) -> np.ndarray:
    """One key for an anchor, the hash and size of the text around it, and the bytes before it."""
    return mix(anchor.view(np.uint64) + mix(text + (size * 64 + before).astype(np.uint64)))


def sorted_suffixes(data: np.ndarray, starts: np.ndarray, length: int, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of suffixes by group and their first `length` bytes, and the places in it where other bytes begin.

    Eight bytes are compared at a time, as one big-endian number.
    """
    text = np.zeros((len(starts), -(-length // 8) * 8), dtype=np.uint8)
    text[:, :length] = np.lib.stride_tricks.sliding_window_view(data, length)[starts]
    numbers = text.view(">u8").astype(np.uint64).T
    order = np.lexsort((*numbers[::-1], group))
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.diff(group[order]) != 0
    for number in numbers:
        new[1:] |= np.diff(number[order]) != 0
    return order, np.flatnonzero(new)


def _gathered(batches: Iterable[pa.RecordBatch], least: Callable[[], int]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least `least()` rows, asked anew for each; the last one may have fewer."""
    waiting, rows = [], 0
    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            rows += batch.num_rows
        if waiting and rows >= least():
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
            waiting, rows = [], 0
    if waiting:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()


def _later_copies(length: int):
    """For sorted rows (anchor, doc_id): which windows of each row an earlier document holds, as bits of a long."""

    def run(batches):
        seen = None  # rows of the anchor at hand that brought something new
        # They are sorted again with every batch, so a batch has as many rows: each is then sorted a few times only.
        for batch in _gathered(batches, lambda: seen.num_rows if seen is not None else 0):
            known = batch.column("known").to_numpy()
            told = np.flatnonzero(known)
            if len(told):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(told)), batch.column("start").take(pa.array(told)), pa.array((1 << known[told].astype(np.int64)) - 1)],
                    names=["doc_id", "start", "windows"],
                )
                batch = batch.filter(pa.array(known == 0))
            if not batch.num_rows:
                continue
            old = 0
            if seen is not None and seen.column("anchor")[0].as_py() == batch.column("anchor")[0].as_py():
                old = seen.num_rows
                batch = pa.Table.from_batches([seen, batch]).combine_chunks().to_batches()[0]
            anchor, doc_id = batch.column("anchor").to_numpy(), batch.column("doc_id").to_numpy()
            before = batch.column("before").to_numpy()
            block = next(text_blocks(batch.column("text"), 1 << 40))
            size = np.diff(block.offsets)
            # Rows with the same surroundings are sorted once; rows ascend by doc_id within an anchor.
            whole = substring_hashes(prefix_hashes(block.data), block.offsets[:-1], block.offsets[1:])
            _, distinct, of = np.unique(_surroundings(anchor, whole, size, before), return_index=True, return_inverse=True)
            count = size[distinct] - length + 1
            # Where an anchor has the same surroundings everywhere, the first row has the earliest document.
            earliest_of = np.where(np.arange(count.max()) < count[:, None], doc_id[distinct][:, None], np.iinfo(np.int64).max)
            number = np.cumsum(np.append(False, anchor[1:] != anchor[:-1]))[distinct]
            several = np.flatnonzero(np.bincount(number)[number] > 1)
            # Windows can only be equal if they hold the anchor at the same place.
            for place in range(length - GRAM + 1) if len(several) else ():
                inside = before[distinct[several]] - place
                held = (inside >= 0) & (inside < count[several])
                at, inside = several[held], inside[held]
                if len(at):
                    row = distinct[at]
                    order, heads = sorted_suffixes(block.data, block.offsets[row] + inside, length, number[at])
                    earliest = np.minimum.reduceat(doc_id[row[order]], heads)
                    earliest_of[at[order], inside[order]] = np.repeat(earliest, np.diff(np.append(heads, len(order))))
            later = earliest_of[of] < doc_id[:, None]
            bits = (later.astype(np.uint64) << np.arange(later.shape[1], dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
            hit = np.flatnonzero(bits[old:]) + old
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_id[hit]), batch.column("start").take(pa.array(hit)), pa.array(bits[hit].view(np.int64))],
                names=["doc_id", "start", "windows"],
            )
            open_anchor = np.sort(distinct[anchor[distinct] == anchor[-1]])
            seen = batch.take(pa.array(open_anchor))

    return run


def _cut(length: int):
    def run(batches):
        for batch in batches:
            removed, spans, digests = [], [], []
            for text, hits in zip(batch.column("text"), batch.column("hits"), strict=True):
                data = np.frombuffer(text.as_py().encode(), dtype=np.uint8)
                start = hits.values.field("start").to_numpy()
                windows = hits.values.field("windows").to_numpy().view(np.uint64)
                marks = np.zeros(len(data) + 1, dtype=np.int64)
                for bit in range(length - GRAM + 1):
                    at = start[(windows >> np.uint64(bit)) & np.uint64(1) == 1] + bit
                    marks[at] += 1
                    marks[at + length] -= 1
                gone = np.cumsum(marks)[:-1] > 0
                removed.append(int(gone.sum()))
                spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                digests.append(hashlib.sha256(data[~gone].tobytes()).digest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(removed, type=pa.int64()), pa.array(spans, type=pa.int64()), pa.array(digests, type=pa.binary())],
                names=["doc_id", "n_removed", "n_spans", "kept"],
            )

    return run


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """How much of every document stays when strings that an earlier document holds go.

    Needs columns doc_id (unique) and text; others are ignored. Texts are UTF-8
    bytes (NULL: none). A byte goes when a string of `length` bytes that covers it
    also starts in a document with a smaller doc_id. Repeats within one document
    stay. Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256.
    """
    if not GRAM <= length < GRAM + 64:
        raise ValueError(f"length must be from {GRAM} to {GRAM + 63} bytes")
    plain = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = stage_table(
        plain.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.unhex(F.sha2("text", 256)).alias("digest")),
        "text-digests",
    )
    first = stage_table(texts.groupBy("digest").agg(F.min("doc_id").alias("first_id")), "distinct-texts")

    def repeated_places() -> DataFrame:
        anchors = repeated_rows(plain.mapInArrow(_anchors(length), "anchor long, known boolean, doc_id long, place int"), "anchor")
        # A document's places are fewer than its bytes. Later copies of a whole text go without a search.
        places = anchors.groupBy("doc_id").agg(F.collect_list("place").alias("places"))
        return places.join(first.select(F.col("first_id").alias("doc_id")), "doc_id")

    def repeated_windows() -> DataFrame:
        suffixes = candidates.mapInArrow(
            _suffixes(length), "anchor long, doc_id long, start int, before int, known int, text binary"
        )
        hits = suffixes.repartition("anchor").sortWithinPartitions("anchor", "doc_id").mapInArrow(
            _later_copies(length), "doc_id long, start int, windows long"
        )
        return hits.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("hits"))

    places = finished_step(repeated_places, "repeated-places")
    candidates = finished_step(lambda: keep_likely(plain, places).join(places, "doc_id"), "texts-with-repeats")
    hits = finished_step(repeated_windows, "repeated-windows")
    shortened = finished_step(
        lambda: candidates.select("doc_id", "text").join(hits, "doc_id")
        .mapInArrow(_cut(length), "doc_id long, n_removed long, n_spans long, kept binary"),
        "shortened",
    )
    copy = (F.col("doc_id") > F.col("first_id")) & (F.col("n_bytes") >= length)
    # A copy shorter than `length` holds no such string, so nothing of it goes.
    return texts.join(first, "digest").join(shortened, "doc_id", "left").select(
        "doc_id",
        "n_bytes",
        F.when(copy, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copy, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.lower(F.hex(F.coalesce("kept", "digest")))).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of the `documents` table without 50-byte strings that earlier documents hold."""
    return remove_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"))

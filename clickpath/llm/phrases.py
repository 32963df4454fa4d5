"""Remove passages that occur more than once, located with Aho-Corasick automata.

1. Short phrases are picked from every text so that each window of `WINDOW` words
   holds one (see `anchors`); documents learn which of theirs occur twice or more,
   but not where.
2. Every task compiles the repeated phrases of its documents into an automaton
   over word numbers and streams the documents through it. That finds every place
   of every phrase, and each place proposes the windows around it.
3. A proposed window is confirmed when its whole word sequence occurs again.

Automata are compiled per block of documents, so their size is bounded and each
document meets only phrases it can hold. Equal texts are searched once.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.anchors import repeated_rows, spread_repeats, window_anchors
from clickpath.llm.textblocks import mix, text_blocks, window_hashes, words
from clickpath.session import stage_table

WINDOW = 35
PHRASE = 12


def _inside(first: np.ndarray, n: int, size: int) -> np.ndarray:
    """True where a run of `size` words starts that stays within its document."""
    ends = np.repeat(first[1:], np.diff(first))
    return np.arange(n) + size <= ends


def _texts(batches):
    for batch in batches:
        counts, digests = [], []
        for text in batch.column("text"):
            found = (text.as_py() or "").encode().split()
            counts.append(len(found))
            digests.append(hashlib.sha256(b" ".join(found)).digest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, type=pa.int64()), pa.array(digests, type=pa.binary())],
            names=["doc_id", "n_words", "digest"],
        )


def _phrases(window: int):
    def run(batches):
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                found = words(block, lower=False)
                grams = window_hashes(found.hashes, PHRASE)
                at, _, _ = window_anchors(grams, window - PHRASE + 1, _inside(found.first, len(found.hashes), window))
                document = np.searchsorted(found.first, at, side="right") - 1
                to, known = spread_repeats(grams[at])
                # A phrase that a document repeats is named once.
                _, named = np.unique(mix(grams[at]) + mix(document.astype(np.uint64)), return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(to[named].view(np.int64)),
                        pa.array(known[named]),
                        batch.column("doc_id").take(pa.array(document[named] + block.first)),
                        pa.array(grams[at[named]].view(np.int64)),
                    ],
                    names=["to", "known", "doc_id", "phrase"],
                )

    return run


def _proposed(window: int):
    def run(batches):
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                found = words(block, lower=False)
                _, numbers = np.unique(found.hashes, return_inverse=True)
                numbers = numbers.tolist()
                automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
                # A phrase's words are read at one of its places; the automaton finds the others.
                grams, example = np.unique(window_hashes(found.hashes, PHRASE), return_index=True)
                phrases = np.unique(batch.column("phrases").slice(block.first, len(block)).flatten().to_numpy().view(np.uint64))
                for at in example[np.searchsorted(grams, phrases)].tolist():
                    automaton.add_word(tuple(numbers[at : at + PHRASE]))
                automaton.make_automaton()
                n = len(numbers)
                marks = np.zeros(n + 1, dtype=np.int64)
                for d in range(len(block)):
                    low, high = int(found.first[d]), int(found.first[d + 1])
                    ends = np.fromiter((end for end, _ in automaton.iter(tuple(numbers[low:high]))), dtype=np.int64)
                    # Windows that hold the whole phrase start between these places.
                    np.add.at(marks, np.maximum(low, low + ends + 1 - window), 1)
                    np.add.at(marks, low + ends + 2 - PHRASE, -1)
                proposed = np.flatnonzero((np.cumsum(marks)[:n] > 0) & _inside(found.first, n, window))
                document = np.searchsorted(found.first, proposed, side="right") - 1
                hashes, known = spread_repeats(window_hashes(found.hashes, window)[proposed])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes.view(np.int64)),
                        pa.array(known),
                        batch.column("doc_id").take(pa.array(document + block.first)),
                        pa.array((proposed - found.first[document]).astype(np.int32)),
                    ],
                    names=["window", "known", "doc_id", "start"],
                )

    return run


def _without(window: int):
    def run(batches):
        for batch in batches:
            removed, digests = [], []
            for text, starts in zip(batch.column("text"), batch.column("starts"), strict=True):
                found = text.as_py().encode().split()
                marks = np.zeros(len(found) + 1, dtype=np.int64)
                starts = starts.values.to_numpy()
                marks[starts] += 1
                np.subtract.at(marks, starts + window, 1)
                keep = np.cumsum(marks)[:-1] == 0
                removed.append(len(found) - int(keep.sum()))
                digests.append(hashlib.sha256(b" ".join(compress(found, keep.tolist()))).digest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(removed, type=pa.int64()), pa.array(digests, type=pa.binary())],
                names=["first_id", "n_removed", "kept"],
            )

    return run


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of every document stays when each repeated passage of `window` words or more goes.

    Needs columns doc_id (unique) and text; others are ignored. Words are split at
    ASCII white space and compared unchanged. A word goes when a window of
    consecutive words that covers it also starts elsewhere, in any document or the
    same one; all copies go. A NULL text has no words. Returns doc_id, n_words,
    n_removed, kept_sha256 (of the kept words joined by one space).
    """
    if window < PHRASE:
        raise ValueError(f"window must be at least {PHRASE} words")
    plain = docs.select("doc_id", "text")
    texts = stage_table(plain.mapInArrow(_texts, "doc_id long, n_words long, digest binary"), "word-digests")
    distinct = stage_table(
        texts.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "distinct-texts"
    )
    repeated = repeated_rows(plain.mapInArrow(_phrases(window), "to long, known boolean, doc_id long, phrase long"), "to")
    # A document's phrases are fewer than its words.
    phrases = repeated.groupBy("doc_id").agg(F.collect_list("phrase").alias("phrases"))
    phrases = phrases.join(distinct.select(F.col("first_id").alias("doc_id")), "doc_id")
    candidates = stage_table(plain.join(phrases, "doc_id"), "texts-with-repeats")
    windows = repeated_rows(candidates.mapInArrow(_proposed(window), "window long, known boolean, doc_id long, start int"), "window")
    starts = windows.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    shortened = candidates.select("doc_id", "text").join(starts, "doc_id").mapInArrow(
        _without(window), "first_id long, n_removed long, kept binary"
    )
    results = stage_table(distinct.join(shortened, "first_id", "left"), "shortened")
    whole = (F.col("copies") > 1) & (F.col("n_words") >= window)
    return texts.join(results, "digest").select(
        "doc_id",
        "n_words",
        F.when(whole, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(whole, F.sha2(F.lit(""), 256)).otherwise(F.lower(F.hex(F.coalesce("kept", "digest")))).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of the `documents` table without passages of 35 words or more that repeat."""
    return remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Katz backoff language model: word triples backing off to pairs, and pairs to single words.

The corpus is held as blocks: whole documents with their tokens numbered in the
block's own vocabulary. Everything a block needs to know about the corpus comes
through `corpus_totals`: blocks send each distinct key once with their own sum,
keys meet in buckets, and every block gets the totals of its keys back. A word or
word sequence of any frequency costs one entry per block. Two exchanges are made:

1. counts of words, pairs and triples, discounted by Good-Turing; one block owns
   each sequence;
2. per history that several blocks hold, the discounted mass of what was seen
   after it and its mass one level below, from which the backoff weight follows
   exactly. What was seen after a history was also seen after its shorter form, so
   both levels are weighed at once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.steps import finished_step
from clickpath.llm.textblocks import mix, text_blocks, words
from clickpath.session import stage_table

MODEL_BLOCK_BYTES = 8 << 20
# Keys meet in this many buckets per block of text, so a bucket stays a few MB.
BLOCKS_PER_BUCKET = 2
# Words in the longest sequences counted.
ORDER = 3
SMOOTHING = 0.1
DISCOUNTED = 5
END, BEGIN = np.uint64(1), np.uint64(2)

CODED = "block long, doc_ids binary, training binary, first binary, codes binary, vocabulary binary"


def _packed(values: np.ndarray) -> bytes:
    """Compressed byte planes: small numbers have the same high bytes."""
    planes = np.ascontiguousarray(values.reshape(-1).view(np.uint8).reshape(-1, values.itemsize).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpacked(data: bytes, kind) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def _coded(batches):
    for batch in batches:
        for large in text_blocks(batch.column("text"), MODEL_BLOCK_BYTES):
            part = batch.slice(large.first, len(large))
            tokens, lengths = [], []
            for block in text_blocks(part.column("text")):
                found = words(block, lower=True)
                tokens.append(np.insert(found.hashes, found.first[1:], END))
                lengths.append(np.diff(found.first) + 1)
            first = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
            vocabulary, codes = np.unique(np.append(np.concatenate(tokens), BEGIN), return_inverse=True)
            ids = part.column("doc_id").to_numpy()
            yield pa.RecordBatch.from_pylist(
                [{
                    "block": int(ids[0]), "doc_ids": ids.astype(np.int64).tobytes(),
                    "training": part.column("training").to_numpy(zero_copy_only=False).tobytes(),
                    "first": first.astype(np.int64).tobytes(),
                    "codes": _packed(codes[:-1].astype("<u4")), "vocabulary": vocabulary.tobytes(),
                }],
                schema=pa.schema([("block", pa.int64())] + [(c, pa.binary()) for c in ("doc_ids", "training", "first", "codes", "vocabulary")]),
            )


@dataclass
class Grams:
    """Distinct word sequences of one length in order of their keys, and each token's sequence.

    `history` and `ending` are the places, among the sequences one word shorter, of
    a sequence without its last and without its first word. The key BEGIN stands
    for the start of a text; no token has it.
    """

    keys: np.ndarray
    of: np.ndarray
    history: np.ndarray | None = None
    ending: np.ndarray | None = None

    def longer(self, first: np.ndarray) -> Grams:
        """The sequences one word longer; `first` holds the first token of each document."""
        begin, size = np.searchsorted(self.keys, BEGIN), len(self.keys)
        history = np.empty_like(self.of)
        history[1:] = self.of[:-1]
        history[first] = begin
        gram, of = np.unique(history * size + self.of, return_inverse=True)
        history, ending = np.append(gram // size, begin), np.append(gram % size, begin)
        keys = mix(mix(self.keys[history]) * np.uint64(3) + self.keys[ending])
        keys[-1] = BEGIN
        order = np.argsort(keys)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        return Grams(keys[order], rank[of], history[order], ending[order])


@dataclass
class Block:
    """Token codes of a block's documents."""

    doc_ids: np.ndarray
    training: np.ndarray
    first: np.ndarray
    codes: np.ndarray
    vocabulary: np.ndarray

    @classmethod
    def read(cls, row: dict) -> Block:
        codes = _unpacked(row["codes"], "<u4").astype(np.int64)
        return cls(
            np.frombuffer(row["doc_ids"], dtype=np.int64), np.frombuffer(row["training"], dtype=bool),
            np.frombuffer(row["first"], dtype=np.int64), codes, np.frombuffer(row["vocabulary"], dtype=np.uint64),
        )

    def learned(self) -> np.ndarray:
        """Which tokens belong to training documents."""
        return np.repeat(self.training, np.diff(self.first))

    def grams(self) -> list[Grams]:
        """Words, pairs, and so on up to ORDER words."""
        levels = [Grams(self.vocabulary, self.codes)]
        while len(levels) < ORDER:
            levels.append(levels[-1].longer(self.first[:-1]))
        return levels


SENT = "bucket int, block long, keys binary, values binary"


def _sent(levels: list[tuple[np.ndarray, np.ndarray]], block: int, buckets: int):
    """Rows (bucket, block, keys, values) of each level's sorted keys, cut into even ranges of the key space.

    Every level has `buckets` buckets of its own.
    """
    edges = np.array([(b << 64) // buckets for b in range(1, buckets)], dtype=np.uint64)
    rows = []
    for level, (keys, values) in enumerate(levels):
        cuts = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
        rows += [
            {"bucket": level * buckets + b, "block": block, "keys": _packed(np.diff(keys[x:y], prepend=np.uint64(0))), "values": _packed(values[x:y])}
            for b, (x, y) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if x < y
        ]
    return pa.RecordBatch.from_pylist(
        rows, schema=pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("values", pa.binary())])
    )


def _totals(kind: str, width: int):
    """Sum values by key over all blocks of a bucket; give every block its keys' totals.

    Marks the first block with a value as the owner, and keys that several blocks sent as shared.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block", ignore_index=True)
        sent = [np.cumsum(_unpacked(k, np.uint64), dtype=np.uint64) for k in rows["keys"]]  # keys travel as differences
        keys = np.concatenate(sent)
        values = np.concatenate([_unpacked(v, kind).reshape(-1, width) for v in rows["values"]])
        distinct, of = np.unique(keys, return_inverse=True)
        sums = np.stack([np.bincount(of, weights=values[:, i], minlength=len(distinct)) for i in range(width)], axis=1)
        some = np.flatnonzero(values[:, 0] > 0)
        owner = np.full(len(distinct), -1)
        owner[of[some][::-1]] = some[::-1]
        owned = owner[of] == np.arange(len(keys))
        shared = np.bincount(of)[of] > 1
        counts = sums[:, 0]
        stats = [int(counts.sum()), int((counts > 0).sum())] + [int((counts == r).sum()) for r in range(1, DISCOUNTED + 2)]
        cuts = np.concatenate([[0], np.cumsum([len(k) for k in sent])])
        back = sums.astype(kind)[of]
        return pd.DataFrame({
            "block": rows["block"], "bucket": rows["bucket"],
            "totals": [_packed(back[x:y]) for x, y in zip(cuts[:-1], cuts[1:], strict=True)],
            "owned": [_packed(owned[x:y]) for x, y in zip(cuts[:-1], cuts[1:], strict=True)],
            "shared": [_packed(shared[x:y]) for x, y in zip(cuts[:-1], cuts[1:], strict=True)],
            "stats": [stats if i == 0 else None for i in range(len(rows))],
        })

    return run


def corpus_totals(sent: Callable[[], DataFrame], kind: str, width: int, name: str) -> DataFrame:
    """Totals over the corpus for rows (bucket, block, keys, values), returned to each block."""
    return finished_step(lambda: sent().groupBy("bucket").applyInPandas(
        _totals(kind, width), "block long, bucket int, totals binary, owned binary, shared binary, stats array<long>"
    ), name)


def _answers(totals: DataFrame, name: str) -> DataFrame:
    """One row per block with its answers in bucket order; a block has one answer per bucket."""
    answer = F.struct("bucket", "totals", "owned", "shared")
    return totals.groupBy("block").agg(F.sort_array(F.collect_list(answer)).alias(name))


def _stats(totals: DataFrame, buckets: int) -> list[list[int]]:
    """For each level the sum of all counts, the number of distinct keys, and how many were counted 1, 2, ... times."""
    level = F.floor(F.col("bucket") / buckets).alias("level")
    each = totals.where("stats is not null").select(level, F.posexplode("stats").alias("i", "n"))
    found = {(r["level"], r["i"]): r["n"] for r in each.groupBy("level", "i").agg(F.sum("n").alias("n")).collect()}
    return [[found.get((n, i), 0) for i in range(DISCOUNTED + 3)] for n in range(ORDER)]


def _level(answers: list[dict] | None, level: int, buckets: int) -> list[dict]:
    return [a for a in answers or [] if a["bucket"] // buckets == level]


def _join(answers: list[dict], kind: str, width: int) -> np.ndarray:
    parts = [_unpacked(a["totals"], kind) for a in answers]
    return np.concatenate([np.zeros(0, dtype=kind), *parts]).reshape(-1, width)


def _marks(answers: list[dict], name: str) -> np.ndarray:
    return np.concatenate([_unpacked(a[name], bool) for a in answers])


def discounts(counts: list[int]) -> np.ndarray:
    """Good-Turing discount ratio for counts 0 to DISCOUNTED + 1, from the numbers of sequences seen 1, 2, ... times.

    Katz's formula; where the corpus is too small for it to lie between 0 and 1, half a count is taken off.
    """
    ratio = np.ones(DISCOUNTED + 2)
    rest = (DISCOUNTED + 1) * counts[DISCOUNTED] / counts[0] if counts[0] else 1
    for r in range(1, DISCOUNTED + 1):
        turing = (r + 1) * counts[r] / (r * counts[r - 1]) if counts[r - 1] else 0
        katz = (turing - rest) / (1 - rest) if rest < 1 else 0
        ratio[r] = katz if 0 < katz < 1 else 1 - 0.5 / r
    return ratio


def _seen_mass(counts: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    return counts * ratio[np.minimum(counts, DISCOUNTED + 1).astype(np.int64)]


def _rows(run):
    def each(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                yield run(batch.slice(i, 1).to_pylist()[0])

    return each


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every whole text under a model learned from the documents where `training` holds.

    Needs columns doc_id (unique) and text; others are ignored. Tokens are words
    split at ASCII white space after folding A-Z, then one end token; a NULL text
    has the end token alone. Returns doc_id, n_tokens, n_known (tokens whose word
    the training texts hold), train_tokens, base_score (single words with
    additive smoothing) and score (Katz backoff from the two words before).
    """
    coded = stage_table(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(training, F.lit(False)).alias("training"))
        .mapInArrow(_coded, CODED),
        "coded-texts",
    )
    buckets = max(1, -(-coded.count() // BLOCKS_PER_BUCKET))

    def send_counts(row):
        block = Block.read(row)
        learned = block.learned()
        counts = [(g.keys, np.bincount(g.of[learned], minlength=len(g.keys)).astype("<u4")) for g in block.grams()]
        return _sent(counts, row["block"], buckets)

    counted = corpus_totals(lambda: coded.mapInArrow(_rows(send_counts), SENT), "<u4", 1, "counts")
    stats = _stats(counted, buckets)
    tokens, distinct, *_ = stats[0]
    floor = tokens + SMOOTHING * (distinct + 1)
    ratios = [discounts(s[2:]) for s in stats]

    def joined() -> DataFrame:
        return coded.join(_answers(counted, "counts"), "block")

    def weigh(row, grams):
        """Counts of all levels, and for each level of histories: times seen, masses of this block's own, shared ones, and the chance of what was seen."""
        answers = [_level(row["counts"], n, buckets) for n in range(ORDER)]
        counts = [_join(a, "<u4", 1)[:, 0].astype(float) for a in answers]
        texts = counts[0][np.searchsorted(grams[0].keys, END)]
        below, histories = (counts[0] + SMOOTHING) / floor, []
        for n in range(1, ORDER):
            seen = counts[n - 1].copy()
            seen[np.searchsorted(grams[n - 1].keys, BEGIN)] = texts
            mass, own = _seen_mass(counts[n], ratios[n]), _marks(answers[n], "owned")
            sums = [mass[own], below[grams[n].ending[own]]]
            masses = np.stack([np.bincount(grams[n].history[own], weights=v, minlength=len(seen)) for v in sums], axis=1)
            below = mass / (seen[grams[n].history] + 1)
            histories.append((seen, masses, _marks(answers[n - 1], "shared"), below))
        return counts, histories

    def send_histories(row):
        grams = Block.read(row).grams()
        _, histories = weigh(row, grams)
        sent = [(g.keys[shared], masses[shared]) for g, (_, masses, shared, _) in zip(grams, histories, strict=False)]
        return _sent(sent, row["block"], buckets)

    weighed = corpus_totals(lambda: joined().mapInArrow(_rows(send_histories), SENT), "<f8", 2, "history-masses")

    def score(row):
        block = Block.read(row)
        grams = block.grams()
        counts, histories = weigh(row, grams)
        single = p = (counts[0] + SMOOTHING) / floor
        for n, (seen, masses, shared, chance) in enumerate(histories, start=1):
            masses[shared] = _join(_level(row["histories"], n - 1, buckets), "<f8", 2)
            # One extra count per history keeps room for unseen words where nothing is discounted.
            backoff = (1 - masses[:, 0] / (seen + 1)) / np.maximum(1 - masses[:, 1], 1e-12)
            p = np.where(counts[n] > 0, chance, backoff[grams[n].history] * p[grams[n].ending])
        starts = block.first[:-1]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(block.doc_ids),
                pa.array(np.diff(block.first)),
                pa.array(np.add.reduceat((counts[0] > 0)[block.codes].astype(np.int64), starts)),
                pa.array(np.add.reduceat(np.log10(single)[block.codes], starts)),
                pa.array(np.add.reduceat(np.log10(p)[grams[-1].of], starts)),
            ],
            names=["doc_id", "n_tokens", "n_known", "base_score", "score"],
        )

    scored = joined().join(_answers(weighed, "histories"), "block", "left").mapInArrow(
        _rows(score), "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the `documents` table; one document in ten, by the checksum of its id, is held out of learning."""
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 10 == 0
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )

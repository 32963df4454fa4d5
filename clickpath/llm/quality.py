"""Quality scores from attention-based multiple-instance learning.

Labels exist for whole documents, but what makes a document poor may stand in a
few of its passages. A document is therefore a bag of passages. An encoder turns
each passage into a vector; gated attention (a tanh branch times a sigmoid
branch) weighs the passages; a logistic layer scores the weighted mean. All
weights are learned together from document labels by gradient descent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.textblocks import text_blocks, words

PASSAGE_WORDS = 64
# At most this many labelled documents train the model; a smaller set is used whole.
TRAINING_DOCUMENTS = 4000
THRESHOLD = 0.3
HIDDEN, STEPS, SEED = 16, 200, 11

_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[33:127] = ~(_LETTER | _DIGIT)[33:127]
_SYMBOL[[44, 46]] = False
FEATURES = 9


def passages(block) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of a block, and each document's first passage.

    A passage is 64 consecutive words, the last one what remains; a document
    without words has one passage of zeros.
    """
    found = words(block, lower=False)
    counts = np.diff(found.first)
    per_document = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(per_document)])
    inside = np.arange(first[-1]) - np.repeat(first[:-1], per_document)
    low = np.repeat(found.first[:-1], per_document) + inside * PASSAGE_WORDS
    high = np.minimum(low + PASSAGE_WORDS, np.repeat(found.first[1:], per_document))
    n = high - low
    features = np.zeros((first[-1], FEATURES), dtype=np.float32)
    some = np.flatnonzero(n > 0)
    if len(some):
        starts, ends, size = found.starts[low[some]], found.ends[high[some] - 1], n[some]
        span = np.maximum(1, ends - starts)
        for i, kind in enumerate((_UPPER, _LETTER, _DIGIT, _SYMBOL)):
            sums = np.concatenate([[0], np.cumsum(kind[block.data])])
            features[some, i] = (sums[ends] - sums[starts]) / span
        repeats = np.zeros(len(found.hashes) + 1, dtype=np.int64)
        repeats[2:] = np.cumsum(found.hashes[1:] == found.hashes[:-1])
        features[some, 4] = (repeats[high[some]] - repeats[low[some] + 1]) / size
        of = np.repeat(np.arange(len(some)), size)
        order = np.lexsort((found.hashes, of))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (found.hashes[order][1:] != found.hashes[order][:-1]) | (of[1:] != of[:-1])
        features[some, 5] = np.bincount(of, weights=new, minlength=len(some)) / size
        features[some, 6] = np.minimum(span / size, 40) / 10
        features[some, 7] = np.log(size) / 4
        features[some, 8] = 1
    return features, first


def forward(w: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Score of every document, and the values that the gradient needs."""
    bag = np.repeat(np.arange(len(first) - 1), np.diff(first))
    h = np.tanh((x - w["mean"]) / w["spread"] @ w["encode"] + w["encode0"])
    t, g = np.tanh(h @ w["value"]), 1 / (1 + np.exp(-(h @ w["gate"])))
    e = (t * g) @ w["weigh"]
    e = np.exp(e - np.maximum.reduceat(e, first[:-1])[bag])
    a = e / np.add.reduceat(e, first[:-1])[bag]
    z = np.add.reduceat(h * a[:, None], first[:-1])
    return 1 / (1 + np.exp(-(z @ w["score"] + w["score0"]))), {"bag": bag, "h": h, "t": t, "g": g, "a": a, "z": z}


def train(x: np.ndarray, first: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Fit all layers to document labels (0 or 1) with Adam over the whole sample."""
    rng = np.random.default_rng(SEED)
    shapes = {"encode": (FEATURES, HIDDEN), "encode0": (HIDDEN,), "value": (HIDDEN, 8), "gate": (HIDDEN, 8),
              "weigh": (8,), "score": (HIDDEN,), "score0": (1,)}
    w = {k: rng.normal(0, 0.3, s) for k, s in shapes.items()}
    w |= {"mean": x.mean(axis=0), "spread": x.std(axis=0) + 0.05}
    xs = (x - w["mean"]) / w["spread"]
    m = {k: [np.zeros(s), np.zeros(s)] for k, s in shapes.items()}
    for step in range(1, STEPS + 1):
        p, v = forward(w, x, first)
        dp = (p - y) / len(y)
        dz = dp[:, None] * w["score"]
        dzb = dz[v["bag"]]
        da = (dzb * v["h"]).sum(axis=1)
        de = v["a"] * (da - np.add.reduceat(da * v["a"], first[:-1])[v["bag"]])
        dtg = de[:, None] * w["weigh"]
        dt, dg = dtg * v["g"] * (1 - v["t"] ** 2), dtg * v["t"] * v["g"] * (1 - v["g"])
        dh = (dzb * v["a"][:, None] + dt @ w["value"].T + dg @ w["gate"].T) * (1 - v["h"] ** 2)
        grads = {"encode": xs.T @ dh, "encode0": dh.sum(axis=0), "value": v["h"].T @ dt, "gate": v["h"].T @ dg,
                 "weigh": (v["t"] * v["g"]).T @ de, "score": v["z"].T @ dp, "score0": dp.sum(keepdims=True)}
        for k, grad in grads.items():
            m[k][0] = 0.9 * m[k][0] + 0.1 * grad
            m[k][1] = 0.99 * m[k][1] + 0.01 * grad**2
            w[k] = w[k] - 0.03 * (m[k][0] / (1 - 0.9**step)) / (np.sqrt(m[k][1] / (1 - 0.99**step)) + 1e-8)
    return w


def _bags(batches):
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            x, first = passages(block)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("quality").slice(block.first, len(block)),
                    pa.ListArray.from_arrays(pa.array((first * FEATURES).astype(np.int32)), pa.array(x.ravel())),
                ],
                names=["quality", "passages"],
            )


def fit_quality(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> dict[str, np.ndarray]:
    """Learn the model from rows (doc_id, text, quality 0 or 1); at most `documents` of them, chosen by a hash of doc_id."""
    sample = labelled.where("quality in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    rows = sample.select("text", F.col("quality").cast("long").alias("quality")).mapInArrow(_bags, "quality long, passages array<float>").toPandas()
    if not len(rows):
        x = np.zeros((2, FEATURES), dtype=np.float32)
        return train(x, np.arange(3), np.array([0.5, 0.5]))
    # A very long document must not outweigh the sample: the features are 36 bytes a passage.
    x = np.concatenate([np.asarray(p, dtype=np.float32) for p in rows["passages"]]).reshape(-1, FEATURES)
    sizes = np.array([len(p) // FEATURES for p in rows["passages"]])
    return train(x, np.concatenate([[0], np.cumsum(sizes)]), rows["quality"].to_numpy(dtype=float))


def _scores(model):
    def run(batches):
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                p, _ = forward(model.value, *passages(block))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, len(block)), pa.array(p.astype(np.float64))], names=["doc_id", "score"]
                )

    return run


def score_quality(docs: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    """doc_id and the score (0 to 1) of every document's whole text; a NULL text is scored as an empty one."""
    model = docs.sparkSession.sparkContext.broadcast(weights)
    return docs.select("doc_id", "text").mapInArrow(_scores(model), "doc_id long, score double")


def _good(model, threshold: float):
    def run(batches):
        for batch in batches:
            keep = [forward(model.value, *passages(block))[0] >= threshold for block in text_blocks(batch.column("text"))]
            yield batch.filter(pa.array(np.concatenate(keep) if keep else [], type=pa.bool_()))

    return run


def keep_good(docs: DataFrame, weights: dict[str, np.ndarray], threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose score reaches `threshold`, all columns unchanged; nothing is shuffled."""
    model = docs.sparkSession.sparkContext.broadcast(weights)
    return docs.mapInArrow(_good(model, threshold), docs.schema)


def held_out(doc_id: Column) -> Column:
    """One document in five, by the checksum of its id; never used for learning."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == 0


def learn_from_table(spark: SparkSession, data_dir: str) -> dict[str, np.ndarray]:
    """The model of a folder's `documents` and `labels`, without held-out rows."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality").where("quality in (0, 1)")
    labels = labels.where(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    return fit_quality(docs.join(F.broadcast(labels), "doc_id"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document of the `documents` table: doc_id, held_out, score, predicted."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_quality(docs, learn_from_table(spark, data_dir)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted"),
    )

"""Near-duplicate documents by a multi-index Hamming join over b-bit MinHash signatures.

A document is the set of its word shingles. Its signature keeps `BITS` bits of
the smallest value of each of several hash functions; two documents with Jaccard
similarity s agree in about a share s of the places. Signatures are cut into
`CHUNKS` chunks of `CHUNK_PLACES` places. If two signatures differ in fewer than
CHUNKS * (ERRORS + 1) places, some chunk differs in at most ERRORS (pigeonhole),
so listing each chunk with every choice of ERRORS places left out gives all such
pairs a common key. Pairs with a common key whose signatures differ in more than
MOST_DIFFERENT places are not compared further. With the values below a pair of
similarity 0.8 is missed with a chance of less than 1e-5.

Documents with equal sets count as one node. Documents sharing a key are not
paired with each other: each is compared with the bucket's leader. Members of a
bucket that are in different components afterwards are compared further where
they also share a rare shingle. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.llm.components import connected_components
from clickpath.llm.textblocks import mix, text_blocks, window_hashes, words
from clickpath.session import stage_table

CHUNKS, CHUNK_PLACES, ERRORS, BITS = 12, 6, 1, 16
# Five standard deviations above the mean distance of a pair of similarity 0.8.
MOST_DIFFERENT = 31
# Rounds of comparing with a leader before the remaining pairs are listed one by one.
LEADER_ROUNDS = 2

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 1 << 63, CHUNKS * CHUNK_PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 1 << 63, CHUNKS * CHUNK_PLACES, dtype=np.uint64)


def shingle_sets(block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every document, and where each document's begin."""
    found = words(block, lower=True)
    counts = np.diff(found.first)
    lengths = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(lengths)])
    hashes = np.empty(first[-1], dtype=np.uint64)
    windows = window_hashes(found.hashes, size)
    long = np.repeat(counts >= size, lengths)
    inside = np.arange(first[-1]) - np.repeat(first[:-1], lengths) + np.repeat(found.first[:-1], lengths)
    hashes[long] = windows[inside[long]]
    for d in np.flatnonzero((counts > 0) & (counts < size)):
        hashes[first[d]] = window_hashes(found.hashes[found.first[d] : found.first[d + 1]], counts[d])[0]
    for d in range(len(block)):
        hashes[first[d] : first[d + 1]].sort()
    keep = np.ones(len(hashes), dtype=bool)
    keep[1:] = hashes[1:] != hashes[:-1]
    keep[first[:-1][lengths > 0]] = True
    return hashes[keep], np.concatenate([[0], np.cumsum(keep)])[first]


def signature_keys(sets: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each (non-empty) set its index keys, and its signature with 7 bits a place, 7 places to a long."""
    places = np.empty((CHUNKS * CHUNK_PLACES, len(first) - 1), dtype=np.uint64)
    for i, (a, b) in enumerate(zip(_FACTORS, _SHIFTS, strict=True)):
        places[i] = mix(np.minimum.reduceat(sets * a + b, first[:-1])) >> np.uint64(64 - BITS)
    keys = []
    for chunk in range(CHUNKS):
        for kept in combinations(range(CHUNK_PLACES), CHUNK_PLACES - ERRORS):
            key = np.full(len(first) - 1, len(keys), dtype=np.uint64)
            for place in kept:
                key = mix(key * np.uint64(1 << BITS) + places[chunk * CHUNK_PLACES + place] + np.uint64(1))
            keys.append(key)
    packed = np.zeros((len(first) - 1, -(-len(places) // 7)), dtype=np.uint64)
    for i, place in enumerate(places):
        packed[:, i // 7] |= (place & np.uint64(0x7F)) << np.uint64(8 * (i % 7))
    return np.stack(keys, axis=1), packed


def _lists(full: np.ndarray, rows: np.ndarray) -> pa.Array:
    """A list column holding the next of `rows` where `full`, else an empty list."""
    offsets = np.concatenate([[0], np.cumsum(full * rows.shape[1])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel().view(np.int64)))


def places_differing(left: str, right: str) -> Column:
    """Number of places in which two packed signatures differ."""
    total = F.lit(0)
    for i in range(-(-CHUNKS * CHUNK_PLACES // 7)):
        different = F.get(left, F.lit(i)).bitwiseXOR(F.get(right, F.lit(i)))
        # Adding 0x7F carries into a byte's free top bit where its place differs.
        carried = (different + F.lit(0x007F7F7F7F7F7F7F)).bitwiseAND(F.lit(0x0080808080808080))
        total = total + F.bit_count(carried)
    return total


def _signatures(size: int):
    def run(batches):
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                sets, first = shingle_sets(block, size)
                n = np.diff(first)
                full = n > 0
                digest = np.zeros(len(n), dtype=np.uint64)
                keys = packed = np.zeros((0, 1), dtype=np.uint64)
                if full.any():
                    begins = np.append(first[:-1][full], first[-1])
                    digest[full] = mix(np.add.reduceat(mix(sets), begins[:-1]))
                    keys, packed = signature_keys(sets, begins)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first, len(block)),
                        pa.array(n.astype(np.int64)),
                        pa.array(digest.view(np.int64)),
                        _lists(full, keys),
                        _lists(full, packed),
                    ],
                    names=["doc_id", "n_shingles", "digest", "keys", "signature"],
                )

    return run


def _sets(size: int):
    def run(batches):
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                sets, first = shingle_sets(block, size)
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(sets.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, len(block)), lists], names=["doc_id", "shingles"]
                )

    return run


def _similar(percent: int):
    def run(batches):
        for batch in batches:
            linked = []
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                x, y = (v.values.to_numpy() for v in (left, right))
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            keep = pa.array(linked, type=pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(keep), batch.column("b").filter(keep)], names=["a", "b"])

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    # Sizes alone rule out many pairs before their sets meet.
    possible = F.least(F.size("left"), F.size("right")) * 100 >= F.greatest(F.size("left"), F.size("right")) * percent
    return pairs.join(right, "b").join(left, "a").where(possible).mapInArrow(_similar(percent), "a long, b long")


def _outsiders(members: DataFrame) -> DataFrame:
    """Members outside the largest component of their bucket; buckets with one component have none."""
    sizes = members.groupBy("key", "component").count()
    largest = sizes.groupBy("key").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"), F.count(F.lit(1)).alias("components")
    ).where("components > 1")
    return members.join(largest, "key").where("component <> largest").select(members.columns)


def _rare_shingle_buckets(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Buckets by rare shingles for what the index buckets left open.

    Two sets that share `percent` of their shingles also share one among the
    rarest (100 - percent) % of each, in one common order. Groups that have only
    a frequent passage in common therefore never meet again here. `place` is the
    shingle's rank in that order, from which `_early_enough` rules out more.
    """
    mixed = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    nodes = stage_table(
        members.join(mixed.select("key"), "key").groupBy("node", "component", "n_shingles")
        .agg(F.first("signature").alias("signature")),
        "open-nodes",
    )
    shingles = stage_table(
        nodes.join(sets, F.col("node") == F.col("doc_id")).select("node", "n_shingles", F.explode("shingles").alias("key")),
        "open-shingles",
    )
    rarest = Window.partitionBy("node").orderBy("count", "key")
    rare = (
        shingles.join(shingles.groupBy("key").count(), "key")
        .withColumn("place", F.row_number().over(rarest))
        .where(F.col("place") <= F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1)
        .where("count > 1")
    )
    return stage_table(rare.select("key", "node", "place").join(nodes, "node"), "rare-shingles")


def _early_enough(percent: int) -> Column:
    """Whether a shared shingle can be the rarest one that two similar enough sets share.

    Such sets have at least `common` shingles in common, so at least common - 1
    follow the rarest shared one in either set. Two groups of copies that differ in
    a passage of their own hold that passage first and are told apart here.
    """
    common = F.ceil((F.col("n_shingles") + F.col("other_n_shingles")) * percent / (100 + percent))
    return (F.col("place") <= F.col("n_shingles") - common + 1) & (F.col("other_place") <= F.col("other_n_shingles") - common + 1)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with the near-duplicate component it belongs to.

    Needs columns doc_id (unique) and text; others are ignored. Words are split
    at ASCII white space after folding A-Z; a text with fewer than `shingle_words`
    words is one shingle; a NULL or blank text has none and is linked with
    nothing. Documents are linked when 100 * |common| >= `percent` * |union|.
    Returns doc_id, n_shingles, component_id (smallest doc_id reachable), kept.
    """
    plain = docs.select("doc_id", "text")
    signed = stage_table(
        plain.mapInArrow(_signatures(shingle_words), "doc_id long, n_shingles long, digest long, keys array<long>, signature array<long>"),
        "signatures",
    )
    full = signed.where("n_shingles > 0")
    # Documents with equal sets: the smallest doc_id stands for all of them.
    nodes = stage_table(
        full.groupBy("digest", "n_shingles").agg(
            F.min("doc_id").alias("node"), F.min_by(F.struct("keys", "signature"), "doc_id").alias("of")
        ),
        "shingle-sets",
    )
    keyed = nodes.select(F.explode("of.keys").alias("key"), "node")
    shared = keyed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    buckets = stage_table(
        keyed.join(shared.select("key"), "key")
        .join(nodes.select("node", "n_shingles", F.col("of.signature").alias("signature")), "node"),
        "buckets",
    )
    sets = stage_table(
        plain.join(buckets.select(F.col("node").alias("doc_id")).distinct(), "doc_id")
        .mapInArrow(_sets(shingle_words), "doc_id long, shingles array<long>"),
        "sets",
    )
    links = tested = None
    members = buckets.withColumn("component", F.col("node"))
    for attempt in range(LEADER_ROUNDS + 1):
        other = [F.col(c).alias(f"other_{c}") for c in ("node", "component", "n_shingles", "signature")]
        possible = F.lit(True)
        if attempt < LEADER_ROUNDS:
            # Another leader each time, the same one in as many buckets as possible.
            order = F.col("node") if attempt == 0 else F.xxhash64("node", F.lit(attempt))
            partners = stage_table(
                members.groupBy("key").agg(
                    F.min_by(F.struct("node", "component", "n_shingles", "signature"), order).alias("leader"),
                    F.min("component").alias("low"), F.max("component").alias("high"),
                ).where("low < high").select("key", "leader.*").select("key", *other),
                "leaders",
            )
        else:
            # What is left of a bucket's largest component needs no comparison within itself.
            members = _rare_shingle_buckets(members, sets, percent)
            partners = stage_table(_outsiders(members).select("key", F.col("place").alias("other_place"), *other), "outsiders")
            possible = _early_enough(percent)
        sizes = F.least("n_shingles", "other_n_shingles") * 100 >= F.greatest("n_shingles", "other_n_shingles") * percent
        near = places_differing("signature", "other_signature") <= MOST_DIFFERENT
        same_key = members["key"] == partners["key"]
        pairs = (
            members.join(partners, same_key & (F.col("component") != F.col("other_component")) & sizes & possible & near)
            .select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"))
            .distinct()
        )
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = stage_table(pairs, "pairs")
        if pairs.isEmpty():
            continue
        tested = pairs if tested is None else tested.unionAll(pairs)
        found = stage_table(_confirmed(pairs, sets, percent), "links")
        if found.isEmpty():
            continue
        links = found if links is None else links.unionAll(found)
        if attempt < LEADER_ROUNDS:
            reached = connected_components(links)
            members = stage_table(
                buckets.join(reached, "node", "left").withColumn("component", F.coalesce("component", "node")), "members"
            )
    component = F.col("node")
    if links is not None:
        nodes = nodes.join(connected_components(links), "node", "left")
        component = F.coalesce("component", "node")
    classes = stage_table(nodes.select("digest", "n_shingles", component.alias("component_id")), "components")
    return signed.join(classes, ["digest", "n_shingles"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.col("doc_id") == F.coalesce("component_id", "doc_id")).alias("kept"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the `documents` table on four-word shingles, similarity 0.8."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=4)

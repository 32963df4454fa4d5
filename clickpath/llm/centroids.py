"""K-means over integer vectors, exact, with bounds that spare most distance scans.

Every vector keeps its cluster and a lower bound on the distance to any other
centroid. When the centroids have moved, that bound must be loosened before it can
be used again. The usual loosening is the farthest move of any centroid. Here it is
found per cluster: all vectors of a cluster lie in a sphere round its centroid, and
in the plane through that centroid and a moved centroid's two positions one can see
how much nearer the move can bring any point of the sphere (`approach`). A move
sideways or away costs little or nothing. Only vectors whose own distance reaches
the loosened bound are compared with every centroid.

The rows stay in Spark tables throughout: a round writes them once, with narrow
bounds, and the driver sees one row per cluster.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.session import stage_table

DIMENSIONS = 64
SCALE = 64

# Integer components up to this size keep every squared distance exact in 64 bits.
LARGEST = 1 << 27

STATE = "vec_id long, vector array<int>, cluster int, distance long, other double, scanned boolean"


def integer_vectors(table: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """vec_id and floor(scale * x) of every component x; vectors of another length, or with a
    component that is NULL or not finite, are left out."""
    whole = (F.size("embedding") == dimensions) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    )
    floors = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    too_large = F.exists(floors, lambda x: F.abs(x) > LARGEST)
    return table.where(F.coalesce(whole, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(too_large, F.raise_error(F.lit(f"a component exceeds {LARGEST} / {scale}")))
        .otherwise(floors.cast("array<int>")).alias("vector"),
    )


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose `<seed>:<vec_id>` has the smallest SHA-256, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    return np.array([r.vector for r in rows], dtype=np.int64)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points (rows) to all centroids (columns)."""
    largest = max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0))
    if 4 * points.shape[1] * int(largest) ** 2 < 1 << 53:  # every sum is exact in floating point, which is faster
        points, centroids = points.astype(np.float64), centroids.astype(np.float64)
    squares = (points * points).sum(1)[:, None] - 2 * (points @ centroids.T) + (centroids * centroids).sum(1)
    return squares.astype(np.int64)


def approach(centre: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> float:
    """An upper bound on how much nearer any point within `radius` of `centre` gets to a centroid that moves.

    Moving along the segment from `old` to `new`, the distance to a point shrinks at the rate cos(a),
    a being the angle at which the point lies off the direction of travel. Seen from any place on the
    segment, the sphere covers at most asin(radius / nearest distance) round its centre, and the centre
    lies least off the direction at the start. So no point is ever less than their difference off it.
    """
    path = (new - old).astype(np.float64)
    length = math.sqrt(path @ path)
    if length == 0:
        return 0.0
    ahead = (centre - old).astype(np.float64)
    along = ahead @ path / length
    aside = math.sqrt(max(ahead @ ahead - along * along, 0.0))
    nearest = math.hypot(aside, along - min(max(along, 0.0), length))
    if nearest <= radius:
        return length
    off = math.atan2(aside, along) - math.asin(radius / nearest)
    return length * math.cos(max(off, 0.0))


def loosening(centroids: np.ndarray, moved: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Per cluster, by how much the distance of its vectors to any other centroid can have fallen."""
    k = len(centroids)
    return np.array([
        max((approach(centroids[i], radii[i], centroids[j], moved[j]) for j in range(k) if j != i), default=0.0)
        for i in range(k)
    ])


def _assign(vectors: DataFrame, centroids: np.ndarray, loosen: np.ndarray | None) -> DataFrame:
    """Assign every vector to its nearest centroid (ties: the smaller number).

    `loosen` is None in the first round, when no vector has a cluster yet. Rows come back with their
    exact squared distance, a lower bound on the distance to any other centroid, and whether all
    centroids had to be compared.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            points = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(n, -1).astype(np.int64)
            if loosen is None:
                cluster, own = np.zeros(n, dtype=np.int32), np.zeros(n, dtype=np.int64)
                other, unsure = np.zeros(n), np.ones(n, dtype=bool)
            else:
                cluster = batch.column("cluster").to_numpy().copy()
                own = ((points - centroids[cluster]) ** 2).sum(1)
                other = batch.column("other").to_numpy() - loosen[cluster]
                # The margin covers rounding, so a vector that is skipped is strictly nearest to its own centroid.
                unsure = np.sqrt(own) * (1 + 1e-9) + 1e-6 >= other
            if unsure.any():
                squares = squared_distances(points[unsure], centroids)
                nearest = squares.argmin(1)
                rows = np.arange(len(nearest))
                cluster[unsure], own[unsure] = nearest, squares[rows, nearest]
                if len(centroids) > 1:
                    squares[rows, nearest] = np.iinfo(np.int64).max
                other[unsure] = np.sqrt(squares.min(1)) * (1 - 1e-9)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(cluster, pa.int32()),
                 pa.array(own, pa.int64()), pa.array(other), pa.array(unsure)],
                names=["vec_id", "vector", "cluster", "distance", "other", "scanned"],
            )

    return vectors.mapInArrow(run, STATE)


def _moved(state: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The floored mean of every cluster's vectors (an empty one stays) and the radius of its sphere."""
    sums = [F.sum(F.col("vector")[i].cast("long")) for i in range(centroids.shape[1])]
    moved, radii = centroids.copy(), np.zeros(len(centroids))
    for row in state.groupBy("cluster").agg(F.count(F.lit(1)), F.max("distance"), *sums).collect():  # a row per cluster
        cluster, count, farthest, *totals = row
        moved[cluster] = [total // count for total in totals]
        radii[cluster] = math.sqrt(farthest) * (1 + 1e-9)
    return moved, radii


def cluster_vectors(table: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1,
                    dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """One row per vector with its cluster after `rounds` rounds of k-means in whole numbers.

    Needs columns vec_id and embedding; others are ignored. Vectors that are NULL, of another length or
    with a NULL or non-finite component give no row. Repeated rows each count and each get a row. With
    fewer vectors than clusters there are as many clusters as vectors; without vectors, no rows. A row
    without a vec_id is chosen as a first centroid only when the others are used up.

    Returns vec_id, cluster, distance (squared), cluster_inertia, inertia, centroid_sha256 and
    scanned (whether the last assignment had to compare all centroids).
    """
    spark = table.sparkSession
    vectors = stage_table(integer_vectors(table, dimensions, scale), "integer-vectors")
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string, scanned boolean")
    state = stage_table(_assign(vectors, centroids, None), "clustered-vectors")
    for _ in range(rounds):
        moved, radii = _moved(state, centroids)
        state = stage_table(_assign(state, moved, loosening(centroids, moved, radii)), "clustered-vectors")
        centroids = moved
    inertia = {r.cluster: r.inertia for r in state.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    summary = spark.createDataFrame(
        [(c, i, sum(inertia.values()), digests[c]) for c, i in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return state.join(F.broadcast(summary), "cluster").select(  # a row per cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256", "scanned"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of the `embeddings` table."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))

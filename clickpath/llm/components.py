"""Connected components by repeated joins; no link or label leaves the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.session import stage_table


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every node of `links` (columns a, b; either order, repeats allowed).

    Each step takes the smallest label among a node's neighbours, then follows
    that label to its own label, so chains shrink by doubling. Returns node,
    component. Nodes without links do not appear.
    """
    both = stage_table(
        links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
        "links",
    )
    labels = stage_table(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        .select("node", F.least("node", "low").alias("component")),
        "labels",
    )
    while True:
        lower = (
            both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("low"))
            .join(labels, F.col("a") == F.col("node"))
            .select("node", "component", F.least("component", "low").alias("low"))
        )
        target = labels.select(F.col("node").alias("low"), F.col("component").alias("lower"))
        step = stage_table(
            lower.join(target, "low", "left")
            .select("node", F.least("low", "lower").alias("next"), "component"),
            "labels",
        )
        labels = step.select("node", F.col("next").alias("component"))
        if step.where("next <> component").isEmpty():
            return labels

"""Bounded-error estimates: distinct browsers, duration quantiles, heavy items.

Each uses a mergeable sketch or a plain partial aggregate, so the work per
task is bounded by the sketch size, not by the number of rows of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.operators.sessions import session_summary, with_session


def approx_daily_browsers(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct active browsers per day estimated with HyperLogLog++ (relative sd `rsd`)."""
    return events.groupBy("event_date").agg(
        F.approx_count_distinct("user_pseudo_id", rsd=rsd).alias("browsers")
    )


def session_devices(events: DataFrame) -> DataFrame:
    """Device class of each session: the greatest non-NULL device.category of its rows."""
    rows = with_session(events, F.col("device.category").alias("category")).where(
        F.col("session_id").isNotNull()
    )
    return rows.groupBy("user_pseudo_id", "session_id").agg(F.max("category").alias("device_category"))


def approx_session_duration_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile session duration per device class.

    percentile_approx keeps a Greenwald-Khanna summary per group; its rank
    error is at most 1/accuracy of the group size.
    """
    durations = session_summary(events).select("user_pseudo_id", "session_id", "duration_s")
    devices = session_devices(events).withColumnRenamed("user_pseudo_id", "_u").withColumnRenamed(
        "session_id", "_s"
    )
    joined = durations.join(
        devices,
        F.col("user_pseudo_id").eqNullSafe(F.col("_u")) & (F.col("session_id") == F.col("_s")),
        "inner",
    )
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    g = joined.groupBy("device_category").agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
    return g.select(
        "device_category",
        "sessions",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def approx_top_items(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least `min_share` of all product-view items.

    Counts are exact: a partial aggregate per item id is as cheap as a sketch
    here, since the number of distinct ids is bounded by the catalog and its
    junk variants. NULL ids count in the total but are not reported.
    """
    items = events.where(F.col("event_name") == "view_item").select(
        F.explode("items.item_id").alias("item_id")
    )
    counts = items.groupBy("item_id").agg(F.count(F.lit(1)).alias("views"))
    total = counts.agg(F.sum("views").alias("_n")).withColumn("_k", F.lit(1))
    return (
        counts.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .where(F.col("item_id").isNotNull() & (F.col("views") >= F.lit(min_share) * F.col("_n")))
        .select("item_id", "views")
    )

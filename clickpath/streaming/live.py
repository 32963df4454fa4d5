"""Jobs that keep running: windows and sessions come out once, when event time has closed them.

Spark's state store holds what is still open, and the watermark (the latest event time less
the lateness allowance) decides when that is closed. Results are appended by the file sink,
which writes each exactly once even if a job is stopped and started again.

The watermark moves with the events, so shards must arrive in the order of their days.
Events behind it are left out by Spark; `late_events` tells how many, and a replay through
`streaming.jobs` counts them, since it does not depend on the order of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpath.streaming import jobs

SESSION_GAP = "30 minutes"


def _appended(closed: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    return closed.writeStream.outputMode("append").format("parquet").option("path", output).option(
        "checkpointLocation", checkpoint
    ).start()


def hourly_funnel(events: DataFrame, output: str, checkpoint: str, lateness_days: int) -> StreamingQuery:
    """Append the funnel-stage events of every UTC hour to `output` once no more can come."""
    rows = jobs.hourly_stage_counts(events).withWatermark("hit_time", f"{lateness_days} days")
    counts = rows.groupBy(F.window("hit_time", "1 hour").alias("w"), "stage").agg(F.count(F.lit(1)).alias("events"))
    return _appended(counts.select(F.col("w.start").alias("window_start"), "stage", "events"), output, checkpoint)


def session_pieces(events: DataFrame, output: str, checkpoint: str, lateness_days: int = 4) -> StreamingQuery:
    """Append every session to `output` once it had no event for 30 minutes and none can come any more.

    A session id that goes on after such a pause gives another piece; `closed_sessions` merges them.
    """
    rows = jobs.session_rows(events).withColumn("hit_time", F.timestamp_micros("event_timestamp"))
    pieces = rows.withWatermark("hit_time", f"{lateness_days} days").groupBy(
        F.session_window("hit_time", SESSION_GAP).alias("w"), "user_pseudo_id", "session_id"
    ).agg(*jobs.session_aggregates())
    return _appended(pieces.drop("w"), output, checkpoint)


def closed_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Session summaries from the pieces stored so far, one row per browser and session id."""
    merged = spark.read.parquet(output).groupBy("user_pseudo_id", "session_id").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        *[F.sum(c).alias(c) for c in ("events", "page_views")], F.bool_or("engaged").alias("engaged"),
        *[F.sum(c).alias(c) for c in ("purchases", "revenue")],
    )
    return jobs.present_sessions(merged)


def late_events(query: StreamingQuery) -> int:
    """State rows that the job left out in its recent batches because they came behind the watermark."""
    return sum(s["numRowsDroppedByWatermark"] for p in query.recentProgress for s in p["stateOperators"])

"""Structured Streaming jobs over the event export.

The export arrives as daily shard files; each job reads them as a file stream,
keeps its progress in a checkpoint folder and can be stopped and restarted at
any point. `trigger_once=True` runs the available shards and returns
(Trigger.AvailableNow); otherwise the job keeps running, one shard per
micro-batch, and the caller owns the returned StreamingQuery.

A micro-batch of a replay is merged into what is stored so far. All new files
are therefore one micro-batch there: with one each, a long backlog would compare
with or rewrite the stored rows once per file.
"""

from __future__ import annotations

import os
import time
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from clickpath.functions.params import hit_time, session_id
from clickpath.operators.actions import funnel_stage, label_of
from clickpath.plans.refresh import add_events
from clickpath.rules import DEFAULT_RULES, SANKEY_LABELS, Rules
from clickpath.sources.events import dedupe_events
from clickpath.sources.schema import WEB_EVENTS
from clickpath.sources.tables import commit_properties, current_commit, read_table, replace_table
from clickpath.streaming import live

LATENESS_DAYS = 4


def stream_path(path: str) -> str:
    """A file-stream path for `path`: shard folders as they are, one local file as a glob."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def event_stream(spark: SparkSession, path: str, files_per_trigger: int | None = 1) -> DataFrame:
    """The event export as a stream, oldest files first, with the declared schema; None takes all new files at once."""
    reader = spark.readStream.schema(WEB_EVENTS).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(path))


def _run(writer, trigger_once: bool):
    query = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


# Hourly funnel ---------------------------------------------------------------


def hourly_stage_counts(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(hit_time, stage) rows of funnel-stage events, stage by event name (Sankey names)."""
    return events.where(F.col("event_name").isin(*rules.funnel_event_names)).select(
        hit_time().alias("hit_time"),
        label_of(funnel_stage(rules), SANKEY_LABELS.stages).alias("stage"),
    )


def _hourly(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.window("hit_time", "1 hour").alias("w"), "stage").agg(
        F.count(F.lit(1)).alias("events")
    ).select(F.col("w.start").alias("window_start"), "stage", "events")


HOURLY = StructType([
    StructField("window_start", TimestampType()), StructField("stage", StringType()), StructField("events", LongType()),
])


def _read_if_any(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet files under `path`, or no rows before anything was written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _store_batch(rows: DataFrame, path: str, number: int) -> None:
    """Store a micro-batch's result under its number and a run of its own; nothing is overwritten."""
    rows.write.parquet(f"{path}/batch={number}/run={time.time_ns()}")


def _stored_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stored results with their `batch`; of a batch that ran again after a stop only the last run counts."""
    keys = [StructField("batch", LongType()), StructField("run", LongType())]
    rows = _read_if_any(spark, path, StructType([*schema.fields, *keys]))
    last = rows.groupBy("batch").agg(F.max("run").alias("run"))  # one row per micro-batch
    return rows.join(F.broadcast(last), ["batch", "run"], "left_semi").select(*schema.fieldNames(), "batch")


def hourly_funnel(
    spark: SparkSession,
    events_path: str,
    output: str,
    checkpoint: str,
    lateness_days: int = LATENESS_DAYS,
    trigger_once: bool = True,
) -> DataFrame:
    """Funnel-stage events per UTC hour; a window is stored once, when it is final.

    A job that keeps running (`trigger_once=False`) is that of `streaming.live`. For a replay, files may arrive in any order, so no row is judged by the order it is read in:
    every micro-batch stores its own hourly counts under its batch number, and `close_hourly_windows` adds
    them up once the available shards are read.
    """

    if not trigger_once:
        return live.hourly_funnel(event_stream(spark, events_path), f"{output}/closed", checkpoint, lateness_days)

    def store(batch: DataFrame, number: int) -> None:
        _store_batch(_hourly(hourly_stage_counts(batch)), f"{output}/parts", number)

    events = event_stream(spark, events_path, None)
    writer = events.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    _run(writer, trigger_once)
    return close_hourly_windows(spark, output, lateness_days)


def close_hourly_windows(spark: SparkSession, output: str, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Store the windows that can no longer change; return them with the current counts of the open ones.

    A window is final when it ended `lateness_days` before the newest one. Rows
    that still reach a stored window are an error, never dropped.
    """
    parts = _stored_batches(spark, f"{output}/parts", HOURLY)
    counts = parts.groupBy("window_start", "stage").agg(F.sum("events").alias("events"))
    stored = _read_if_any(spark, f"{output}/closed", HOURLY)
    newest = parts.agg(F.max("window_start")).first()[0]
    if newest is None:
        return stored
    limit = newest - timedelta(days=lateness_days, hours=1)
    final = counts.where(F.col("window_start") <= F.lit(limit))
    last = stored.agg(F.max("window_start")).first()[0]
    if last is not None:
        late = final.where(F.col("window_start") <= F.lit(last)).exceptAll(stored)
        if not late.isEmpty():
            raise RuntimeError(f"events arrived more than {lateness_days} days late for windows already stored: {late.first()}")
        final = final.where(F.col("window_start") > F.lit(last))
    final.write.mode("append").parquet(f"{output}/closed")
    return spark.read.schema(HOURLY).parquet(f"{output}/closed").unionByName(counts.where(F.col("window_start") > F.lit(limit)))


# Deduplication ---------------------------------------------------------------


def dedup_events(
    spark: SparkSession,
    events_path: str,
    output: str,
    checkpoint: str,
    trigger_once: bool = True,
):
    """Exact repeat rows removed as shards stream in, in whatever order their files arrive.

    Repeats name the same shard, so a micro-batch is compared with the stored rows
    of its own shards only; there is no state that could expire.
    """
    def store(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        stored = _stored_batches(session, output, WEB_EVENTS)
        shards = batch.select("table_suffix").distinct()  # one row per day in the batch
        earlier = stored.where(F.col("batch") != number).join(F.broadcast(shards), "table_suffix", "left_semi")
        _store_batch(dedupe_events(batch, earlier.drop("batch")), output, number)

    events = event_stream(spark, events_path, None if trigger_once else 1)
    writer = events.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    query = _run(writer, trigger_once)
    if not trigger_once:
        return query
    return _stored_batches(spark, output, WEB_EVENTS).drop("batch")


# Session roll-up -------------------------------------------------------------

_SESSION_PARTS = (
    "user_pseudo_id string, session_id bigint, first_ts bigint, last_ts bigint, events bigint, "
    "page_views bigint, engaged boolean, purchases bigint, revenue double"
)


def session_rows(events: DataFrame) -> DataFrame:
    """What the session aggregates read of every event with a session id."""
    keys = F.col("event_params.key")
    strings = F.col("event_params.value.string_value")
    engaged = F.exists(F.arrays_zip(keys.alias("k"), strings.alias("v")),
                       lambda p: (p["k"] == "session_engaged") & (p["v"] == "1"))
    return events.select(
        "user_pseudo_id", session_id().alias("session_id"), "event_timestamp", "event_name",
        engaged.alias("engaged"), F.col("ecommerce.purchase_revenue").alias("revenue"),
    ).where(F.col("session_id").isNotNull())


def session_aggregates(purchase_event: str = "purchase") -> list[Column]:
    """Aggregates of which those of a whole session follow from those of its parts."""
    is_purchase = F.col("event_name") == purchase_event
    return [
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == "page_view").alias("page_views"),
        F.coalesce(F.bool_or("engaged"), F.lit(False)).alias("engaged"),
        F.count_if(is_purchase).alias("purchases"),
        F.sum(F.when(is_purchase, F.col("revenue"))).alias("revenue"),
    ]


def session_parts(events: DataFrame, purchase_event: str = "purchase") -> DataFrame:
    """Mergeable per-session aggregates of a batch of events."""
    return session_rows(events).groupBy("user_pseudo_id", "session_id").agg(*session_aggregates(purchase_event))


def merge_session_parts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Combine two sets of session aggregates key by key (upsert)."""
    o = old.select([F.col(c).alias(f"o_{c}") for c in old.columns])
    joined = new.join(
        o,
        F.col("user_pseudo_id").eqNullSafe(F.col("o_user_pseudo_id"))
        & (F.col("session_id") == F.col("o_session_id")),
        "full_outer",
    )

    def pick(c):
        return F.coalesce(F.col(c), F.col(f"o_{c}"))

    def add(c):
        return F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"o_{c}"), F.lit(0))

    both_null = F.col("revenue").isNull() & F.col("o_revenue").isNull()
    return joined.select(
        F.when(F.col("session_id").isNotNull(), F.col("user_pseudo_id"))
        .otherwise(F.col("o_user_pseudo_id")).alias("user_pseudo_id"),
        pick("session_id").alias("session_id"),
        F.least("first_ts", "o_first_ts").alias("first_ts"),
        F.greatest("last_ts", "o_last_ts").alias("last_ts"),
        add("events").alias("events"),
        add("page_views").alias("page_views"),
        (F.coalesce(F.col("engaged"), F.lit(False)) | F.coalesce(F.col("o_engaged"), F.lit(False))).alias("engaged"),
        add("purchases").alias("purchases"),
        F.when(both_null, F.lit(None).cast("double"))
        .otherwise(F.coalesce(F.col("revenue"), F.lit(0.0)) + F.coalesce(F.col("o_revenue"), F.lit(0.0)))
        .alias("revenue"),
    )


def present_sessions(parts: DataFrame) -> DataFrame:
    """Session aggregates in the session-summary shape."""
    return parts.select(
        "user_pseudo_id",
        "session_id",
        F.timestamp_micros("first_ts").alias("started"),
        F.timestamp_micros("last_ts").alias("ended"),
        F.floor((F.col("last_ts") - F.col("first_ts")) / 1_000_000).cast("long").alias("duration_s"),
        "events",
        "page_views",
        "engaged",
        "purchases",
        "revenue",
    )


def session_rollup(
    spark: SparkSession,
    events_path: str,
    target: str,
    checkpoint: str,
    start: str,
    end: str,
    trigger_once: bool = True,
):
    """Session summaries kept current from the stream, upserted by (browser, session id).

    Each micro-batch is reduced to per-session aggregates and merged into the
    stored table, which is replaced atomically with the batch id recorded; a
    batch replayed after a restart finds its id already stored and is skipped.
    A job that keeps running (`trigger_once=False`) is that of `streaming.live`, which
    stores a session when it is closed.
    """
    events = event_stream(spark, events_path, None if trigger_once else 1).where(F.col("table_suffix").between(start, end))
    if not trigger_once:
        return live.session_pieces(events, target, checkpoint)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        state = commit_properties(spark, target)
        if state.get("batch_id", -1) >= batch_id:
            return
        parts = batch.groupBy("user_pseudo_id", "session_id").agg(*session_aggregates())
        if current_commit(spark, target) is not None:
            parts = merge_session_parts(read_table(spark, target), parts)
        replace_table(parts, target, {"batch_id": batch_id})

    writer = session_rows(events).writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    _run(writer, trigger_once)
    if current_commit(spark, target) is None:
        return present_sessions(spark.createDataFrame([], _SESSION_PARTS))
    return present_sessions(read_table(spark, target))


# Journey ---------------------------------------------------------------------


def journey_stream(
    spark: SparkSession,
    events_path: str,
    target: str,
    checkpoint: str,
    start: str,
    end: str,
    rules: Rules = DEFAULT_RULES,
    trigger_once: bool = True,
):
    """The journey table kept current as events stream in.

    Each micro-batch is added to the stored journey at the cost of the sessions
    it touches (see `clickpath.plans.refresh`), and its id is recorded in the same
    commit, so a batch replayed after a restart is not added again.
    """

    def refresh(batch: DataFrame, batch_id: int) -> None:
        if commit_properties(spark, target).get("batch_id", -1) < batch_id:
            add_events(batch, target, {"batch_id": batch_id}, rules)

    writer = (
        event_stream(spark, events_path, None if trigger_once else 1).where(F.col("table_suffix").between(start, end))
        .writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    )
    query = _run(writer, trigger_once)
    if not trigger_once:
        return query
    return read_table(spark, target)


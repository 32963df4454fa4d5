"""Readers for the daily and intraday event exports and the two catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.session import stage_table
from clickpath.sources import schema as S

# Hashes of repeated rows that are broadcast at most (8 bytes each).
MOST_REPEATED = 4_000_000


def read_event_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the daily event export with its declared nested schema.

    `path` is either a directory of `table_suffix=yyyyMMdd/` shard folders or
    Parquet files that carry `table_suffix` as a column; either way each row
    exposes the shard it was loaded into. With the folder layout a filter on
    `table_suffix` prunes whole shards before any file is opened.
    """
    return spark.read.schema(S.WEB_EVENTS).parquet(path)


def restrict_shard_dates(events: DataFrame, start: str, end: str) -> DataFrame:
    """Keep shards whose yyyyMMdd suffix lies in [start, end], compared as strings.

    The decision is by shard, not by event time: a late row loaded into a shard
    inside the range is kept even when its own date lies outside.
    """
    return events.where(F.col("table_suffix").between(F.lit(start), F.lit(end)))


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """Read the product catalog (one row per item_id)."""
    return spark.read.schema(S.PRODUCTS).parquet(path)


def read_promotions(spark: SparkSession, path: str) -> DataFrame:
    """Read the promotion catalog (one row per promotion_id)."""
    return spark.read.schema(S.PROMOTIONS).parquet(path)


def merge_intraday_events(daily: DataFrame, intraday: DataFrame) -> DataFrame:
    """Daily rows plus the intraday rows of shards the daily export does not have yet.

    Once a daily shard exists it replaces every intraday row of that shard, so a
    day held by both exports is never counted twice. The set of daily shard
    suffixes has one row per calendar day, so it is broadcast to an anti join
    and the intraday side is never shuffled.
    """
    daily_shards = daily.select("table_suffix").distinct()
    late_days = intraday.join(F.broadcast(daily_shards), "table_suffix", "left_anti")
    return daily.unionByName(late_days.select(*daily.columns))


def _distinct(rows: DataFrame, held: DataFrame | None) -> DataFrame:
    return rows.dropDuplicates() if held is None else rows.subtract(held)


def dedupe_events(events: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Remove exact repeat rows, keeping one copy of each, and rows that `earlier` (same columns) holds.

    Only a hash of every row is shuffled. A row whose hash occurs once has no repeat
    and stays where it is read; the others are compared on every column. Where more
    than MOST_REPEATED hashes occur again, all rows are compared that way.
    """
    row = F.xxhash64(*events.columns).alias("_row")
    hashes = events.select(row)
    if earlier is not None:
        hashes = hashes.unionAll(earlier.select(row))
    again = stage_table(hashes.groupBy("_row").count().where("count > 1").select("_row"), "repeated-hashes")
    if again.count() > MOST_REPEATED:
        return _distinct(events, earlier)

    def matched(rows: DataFrame, how: str) -> DataFrame:
        return rows.select("*", row).join(F.broadcast(again), "_row", how).select(*events.columns)

    held = None if earlier is None else matched(earlier, "left_semi")
    return matched(events, "left_anti").unionAll(_distinct(matched(events, "left_semi"), held))

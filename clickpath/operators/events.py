"""Flat projections of the nested event record.

Each function takes the event export (already restricted to the wanted shards)
and returns a narrow DataFrame. Only the struct fields used are selected, so
Parquet reads just those leaf columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.params import (
    PAGE_LOCATION_KEY,
    PAGE_TITLE_KEY,
    hit_time,
    landing_param,
    session_id,
    source_medium,
)
from clickpath.rules import DEFAULT_RULES, Rules


def event_session_ids(events: DataFrame) -> DataFrame:
    """One row per event with its supplied session id (NULL when absent)."""
    return events.select(
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        "table_suffix",
        session_id().alias("session_id"),
    )


def landing_pages(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each session start with its lower-cased landing page title and URL."""
    is_start = F.col("event_name") == F.lit(rules.session_start)
    return events.where(is_start).select(
        session_id().alias("session_id"),
        "user_pseudo_id",
        hit_time().alias("hit_time"),
        landing_param(PAGE_TITLE_KEY, is_start).alias("page_title"),
        landing_param(PAGE_LOCATION_KEY, is_start).alias("page_location"),
    )


def item_events(events: DataFrame) -> DataFrame:
    """One row per event and item; event-level order totals repeat on every item.

    Events with an empty or NULL items array give no row (inner explode).
    """
    return events.select(
        "event_date",
        hit_time().alias("hit_time"),
        "user_pseudo_id",
        session_id().alias("session_id"),
        "event_name",
        F.col("ecommerce.purchase_revenue").alias("revenue"),
        F.col("ecommerce.total_item_quantity").alias("items"),
        F.explode("items").alias("item"),
    ).select(
        "event_date",
        "hit_time",
        "user_pseudo_id",
        "session_id",
        "event_name",
        F.col("item.item_id").alias("item_id"),
        F.col("item.promotion_name").alias("promotion_name"),
        "revenue",
        "items",
    )


def event_context(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One flat row per event: device class, place, channel, campaign and landing page."""
    is_start = F.col("event_name") == F.lit(rules.session_start)
    return events.select(
        "event_date",
        hit_time().alias("hit_time"),
        "user_pseudo_id",
        session_id().alias("session_id"),
        "event_name",
        F.col("device.category").alias("category"),
        F.col("geo.region").alias("region"),
        F.col("geo.city").alias("city"),
        landing_param(PAGE_TITLE_KEY, is_start).alias("page_title"),
        landing_param(PAGE_LOCATION_KEY, is_start).alias("page_location"),
        source_medium().alias("source_medium"),
        F.col("traffic_source.name").alias("campaign_name"),
    )


def flatten_event_params(events: DataFrame) -> DataFrame:
    """Long table with one row per event parameter (1-based position kept)."""
    return events.select(
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        "table_suffix",
        F.posexplode("event_params").alias("pos", "param"),
    ).select(
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        "table_suffix",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("param.key").alias("key"),
        F.col("param.value.string_value").alias("string_value"),
        F.col("param.value.int_value").alias("int_value"),
        F.col("param.value.double_value").alias("double_value"),
    )

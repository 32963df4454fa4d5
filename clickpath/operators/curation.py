"""From raw exports to one clean, flat event table.

Rows that fail a check of `operators.quality` and purchases sent again are set aside
with a reason; of exact repeats one copy stays. Every input row is then clean,
quarantined or a dropped repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.functions.params import PAGE_LOCATION_KEY, hit_time, session_id
from clickpath.operators.commerce import NOT_SET
from clickpath.operators.quality import rejection_reason

CLEAN_COLUMNS = [
    "event_date", "hit_time", "event_name", "user_pseudo_id", "session_id", "page_location",
    "device_category", "transaction_id", "revenue", "item_count",
]
RESENT = "resent_order"


def day_part(event_date: Column) -> Column:
    """The part of a table by day that holds a row; dates that are no date share one."""
    return F.when(event_date.rlike(r"^[0-9]{8}\z"), event_date).otherwise("undated")


def first_value(key: str) -> Column:
    """String value of the first parameter with this key, NULL if there is none."""
    place = F.array_position("event_params.key", F.lit(key)).cast("int")
    return F.when(place > 0, F.element_at("event_params.value.string_value", place))


def checked_rows(events: DataFrame) -> DataFrame:
    """One flat row per event with its part, a digest of the whole raw row, and the reason it fails, if any.

    Repeats are told by the digest, so only the flat columns are shuffled to find them.
    """
    reason = rejection_reason()
    return events.select(
        day_part(F.col("event_date")).alias("part"),
        F.unhex(F.sha2(F.to_json(F.struct(*events.columns)), 256)).alias("row"),
        "event_date",
        hit_time().alias("hit_time"),
        "event_name",
        "user_pseudo_id",
        F.when(reason.isNull(), session_id()).alias("session_id"),
        first_value(PAGE_LOCATION_KEY).alias("page_location"),
        F.col("device.category").alias("device_category"),
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        F.col("ecommerce.purchase_revenue").alias("revenue"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("item_count"),
        "table_suffix",
        reason.alias("reason"),
    )


def first_sendings(events: DataFrame, purchase_event: str = "purchase") -> DataFrame:
    """When each usable order id was sent first: order_id, first_sent. Reads purchases only."""
    order = F.col("ecommerce.transaction_id")
    return (
        events.where((F.col("event_name") == purchase_event) & (order != NOT_SET) & rejection_reason().isNull())
        .groupBy(order.alias("order_id")).agg(hit_time(F.min("event_timestamp")).alias("first_sent"))
    )


def mark_resent_orders(rows: DataFrame, firsts: DataFrame, purchase_event: str = "purchase") -> DataFrame:
    """The checked rows; purchases later than the first sending of their order get the reason RESENT.

    Other events have no order to look up: their NULL key matches nothing and is not sent to one task,
    since they go round the join.
    """
    is_order = F.col("reason").isNull() & (F.col("event_name") == purchase_event) & F.col("transaction_id").isNotNull()
    is_order = F.coalesce(is_order, F.lit(False))
    orders = rows.where(is_order).join(firsts, F.col("transaction_id") == F.col("order_id"), "left")
    marked = orders.withColumn("reason", F.when(F.col("hit_time") > F.col("first_sent"), RESENT)).select(rows.columns)
    return rows.where(~is_order).unionByName(marked)


def clean_rows(checked: DataFrame) -> DataFrame:
    """Clean rows with their part, one copy of each."""
    passing = checked.where(F.col("reason").isNull())
    return passing.dropDuplicates(["row"]).select(*CLEAN_COLUMNS, "part")


def quarantined_rows(checked: DataFrame) -> DataFrame:
    """Failing rows with their part, reason and shard. A purchase sent again counts once, like a clean row."""
    failing = checked.where(F.col("reason").isNotNull())
    resent = F.col("reason") == RESENT
    rows = failing.where(~resent).unionByName(failing.where(resent).dropDuplicates(["row"]))
    return rows.select(*CLEAN_COLUMNS, "table_suffix", "reason", "part")

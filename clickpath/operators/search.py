"""What shoppers look at and buy after a site search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.joins import join_null_safe
from clickpath.functions.params import event_param
from clickpath.operators.ordered import ordered_scan
from clickpath.operators.sessions import SESSION, trim_lower, with_session
from clickpath.rules import DEFAULT_RULES, Rules


def latest_at_or_before(moments: DataFrame, marks: DataFrame, by: list[str]) -> DataFrame:
    """As-of join that keeps ties: every moment with each mark at the latest time at or before it.

    `moments` has the columns `by` and ts, each combination once; `marks` has `by`, ts and columns of
    its own. NULL keys match NULL keys. Moments before any mark give no row. The latest time comes from
    one ordered scan, which also splits a group that holds much of the data; an equality join then
    fetches all marks of that time.
    """
    times = marks.select(*by, "ts", F.col("ts").alias("mark_ts")).distinct()
    line = times.withColumn("late", F.lit(0)).unionByName(
        moments.select(*by, "ts", F.lit(None).cast("long").alias("mark_ts"), F.lit(1).alias("late"))
    )
    order = [F.col("ts").asc(), F.col("late").asc()]
    scanned = ordered_scan(line, by=by, order=order, running_max={"latest": "mark_ts"})
    found = scanned.where((F.col("late") == 1) & F.col("latest").isNotNull()).select(*by, "ts", "latest")
    return join_null_safe(found, marks.withColumnRenamed("ts", "latest"), [*by, "latest"])


def search_term_products(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per search term and product: sessions that viewed the product after searching the term, and that bought it then.

    A view belongs to the session's latest search at or before it; if several terms were searched at
    that instant, to each. Terms are compared without case and outer blanks. A session counts as buying
    if a purchase holds the product at the time of such a view or later.
    """
    rows = with_session(events, F.col("event_timestamp").alias("ts"), "event_name", "event_params", "items").where(
        "session_id is not null"
    )
    searches = rows.where(F.col("event_name") == rules.view_search_results).select(
        *SESSION, "ts", trim_lower(event_param("search_term", "string_value")).alias("term")
    ).where("term is not null").distinct()

    def items_of(stage: int) -> DataFrame:
        chosen = rows.where(F.col("event_name").isin(*rules.funnel_events[stage - 1]))
        return chosen.select(*SESSION, "ts", F.explode("items.item_id").alias("item_id")).where("item_id is not null")

    views = items_of(3).distinct()
    credited = latest_at_or_before(views.select(*SESSION, "ts").distinct(), searches, SESSION)
    viewed = join_null_safe(views, credited, [*SESSION, "ts"]).groupBy("term", "item_id", *SESSION).agg(
        F.min("ts").alias("first_view")
    )
    bought = items_of(6).groupBy("item_id", *SESSION).agg(F.max("ts").alias("last_purchase"))
    return join_null_safe(viewed, bought, ["item_id", *SESSION], "left").groupBy("term", "item_id").agg(
        F.count(F.lit(1)).alias("view_sessions"),
        F.count_if(F.col("last_purchase") >= F.col("first_view")).alias("buying_sessions"),
    )

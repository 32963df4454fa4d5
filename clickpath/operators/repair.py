"""Funnel rows with the session and product ids that collection gaps took from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.functions.params import hit_time, session_id
from clickpath.operators.actions import funnel_stage, label_of
from clickpath.operators.commerce import NOT_SET
from clickpath.operators.ordered import ordered_scan
from clickpath.rules import DEFAULT_RULES, JOURNEY_LABELS, LabelSet, Rules

USER = "user_pseudo_id"
NEAR_US = 30 * 60 * 1_000_000


def case_folded(text: str | Column) -> Column:
    """Text without differences of case, also where one letter's capitals are two (ß and SS).

    The dotless i has the capital I but is a letter of its own, so it is kept aside.
    """
    # Spark reduces lower(upper(x)) to lower(x); the empty literals keep all three steps.
    small = F.concat(F.lower(F.translate(text, "ı", "\ue000")), F.lit(""))
    return F.lower(F.concat(F.upper(small), F.lit("")))


def nearest_sessions(rows: DataFrame, within_us: int = NEAR_US) -> DataFrame:
    """For each instant of a browser without a session id the id nearest in time, as (user_pseudo_id, ts, near).

    `rows` has user_pseudo_id, ts, session_id and `wanted`, which marks the rows that need an id. At equal
    distance the earlier one wins, then the greatest id. Only browsers with such rows are ordered: once
    forwards for the last id before, once backwards for the next one.
    """
    known = rows.where(F.col(USER).isNotNull())
    lost = known.where(F.col("wanted") & F.col("session_id").isNull()).select(USER, "ts").distinct()
    marks = known.where("session_id is not null").join(lost.select(USER).distinct(), USER, "left_semi").groupBy(USER, "ts").agg(
        F.max("session_id").alias("session_id")
    )
    line = marks.unionByName(lost, allowMissingColumns=True)
    has_id = F.col("session_id").isNotNull()

    def scanned(line: DataFrame, sign: int, name: str) -> DataFrame:
        at = (sign * F.col("ts")).alias("at")
        marked = line.withColumn("mark", F.when(has_id, F.struct(at, "session_id")))
        order = [(sign * F.col("ts")).asc(), F.col("session_id").asc_nulls_last()]
        return ordered_scan(marked, by=[USER], order=order, running_max={name: "mark"}).drop("mark")

    both = scanned(scanned(line, 1, "before"), -1, "after").where(~has_id)
    back, ahead = F.col("ts") - F.col("before.at"), -F.col("after.at") - F.col("ts")
    earlier = F.coalesce(back <= ahead, back.isNotNull())
    near = F.when(earlier & (back <= within_us), F.col("before.session_id")).when(~earlier & (ahead <= within_us), F.col("after.session_id"))
    return both.select(USER, "ts", near.alias("near")).where("near is not null")


def _only(products: DataFrame, key: Column, name: str) -> DataFrame:
    """Keys that exactly one product has, with its id."""
    return products.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias("n"), F.min("item_id").alias("only_id")).where(
        F.col(name).isNotNull() & (F.col("n") == 1)
    ).drop("n")


def repaired_funnel_actions(
    events: DataFrame, products: DataFrame, rules: Rules = DEFAULT_RULES, labels: LabelSet = JOURNEY_LABELS
) -> DataFrame:
    """Funnel rows, one per event item, with lost session ids and product ids restored where only one fits.

    A lost session id is taken from the browser's nearest event within half an hour. A product id that the
    catalog lacks is found by the item's name if it is missing, else by the same id in another case.
    """
    is_funnel = F.col("event_name").isin(*rules.funnel_event_names)
    seen = events.select(USER, F.col("event_timestamp").alias("ts"), session_id().alias("session_id"), is_funnel.alias("wanted"))
    rows = events.where(is_funnel).select(
        USER, F.col("event_timestamp").alias("ts"), session_id().alias("own"), funnel_stage(rules).alias("stage"), F.explode("items").alias("item")
    ).select(USER, "ts", "own", "stage", "item.item_id", "item.item_name")

    # Only rows without an id look for one, so the others stay out of that join.
    lost = rows.where("own is null").join(nearest_sessions(seen), [USER, "ts"], "left")
    rows = rows.where("own is not null").withColumn("near", F.lit(None).cast("long")).unionByName(lost)

    no_id = F.col("item_id").isNull() | (F.col("item_id") == NOT_SET)
    exact = products.select(F.col("item_id").alias("catalog_id"))
    names = F.concat(F.lit("name "), "item_name")
    ids = F.concat(F.lit("id "), case_folded("item_id"))
    likely = _only(products, names, "key").unionByName(_only(products, ids, "key"))
    rows = rows.join(exact, F.col("item_id") == F.col("catalog_id"), "left")
    rows = rows.withColumn("key", F.when(F.col("catalog_id").isNull(), F.when(no_id, names).otherwise(ids))).join(likely, "key", "left")
    return rows.select(
        USER, F.coalesce("own", "near").alias("session_id"), hit_time("ts").alias("hit_time"),
        label_of("stage", labels.stages).alias("funnel_action"), F.coalesce("only_id", "item_id").alias("sku"),
        F.col("near").isNotNull().alias("session_repaired"), F.col("only_id").isNotNull().alias("sku_repaired"),
    )

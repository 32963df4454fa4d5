"""Which discovery method earns the orders: attribution models side by side, Shapley credit, time to buy."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.joins import join_null_safe
from clickpath.functions.params import session_id
from clickpath.operators.actions import label_of
from clickpath.operators.attribution import attributed_rows, first_touch_rows, last_touch_rows
from clickpath.operators.commerce import NOT_SET
from clickpath.operators.sessions import SESSION, with_session
from clickpath.rules import JOURNEY_LABELS, LabelSet

PLACE = [*SESSION, "ts"]
MODELS = ["journey", "first_touch", "last_touch", "linear"]
PURCHASE_STAGE = 6


def orders_by_place(events: DataFrame, purchase_event: str = "purchase") -> DataFrame:
    """Orders and revenue per (browser, session, instant) of the purchase row that each order keeps.

    An order keeps its earliest row; of tied ones that with the greatest browser, then session, and the
    largest revenue of any. Purchases without a usable id are orders of their own.
    """
    rows = events.where(F.col("event_name") == purchase_event).select(
        *SESSION[:1], session_id().alias("session_id"), F.col("event_timestamp").alias("ts"),
        F.col("ecommerce.transaction_id").alias("order"), F.col("ecommerce.purchase_revenue").alias("revenue"),
    )
    has_id = F.coalesce(F.col("order") != NOT_SET, F.lit(False))
    instants = rows.where(has_id).groupBy("order", "ts").agg(F.max(F.struct(*SESSION)).alias("who"), F.max("revenue").alias("revenue"))
    kept = instants.groupBy("order").agg(F.min(F.struct("ts", "who", "revenue")).alias("k")).select("k.who.*", "k.ts", "k.revenue")
    return kept.unionByName(rows.where(~has_id).drop("order")).groupBy(*PLACE).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.coalesce("revenue", F.lit(0.0))).alias("revenue")
    )


def model_comparison(orders: DataFrame, funnel: DataFrame, discovery: DataFrame, labels: LabelSet = JOURNEY_LABELS) -> DataFrame:
    """Orders and revenue that each discovery method earns under four attribution models.

    Every model names a set of methods for the place of an order, and the order is split equally over it;
    an empty set is plain navigation. So all models share out the same orders and revenue.
    """
    places = orders.where("session_id is not null").select(*PLACE)
    first_use = discovery.where("session_id is not null").groupBy(*SESSION, "rule").agg(F.min("ts").alias("first_use"))
    named = {
        "journey": attributed_rows(funnel, discovery).where(F.col("stage") == PURCHASE_STAGE),
        "first_touch": first_touch_rows(places, discovery),
        "last_touch": last_touch_rows(places, discovery),
        "linear": join_null_safe(places, first_use, SESSION).where(F.col("first_use") <= F.col("ts")),
    }
    sets = None
    for model in MODELS:
        rows = named[model].select(F.lit(model).alias("model"), *PLACE, F.coalesce("rule", F.lit(0)).alias("rule"))
        sets = rows if sets is None else sets.unionByName(rows)
    sets = sets.groupBy("model", *PLACE).agg(F.collect_set("rule").alias("rules"))  # at most one entry per method
    credited = join_null_safe(
        orders.withColumn("model", F.explode(F.array(*map(F.lit, MODELS)))), sets, ["model", *PLACE], "left"
    ).withColumn("rules", F.coalesce("rules", F.array(F.lit(0))))
    share = F.size("rules")
    earned = (
        credited.select("model", F.explode("rules").alias("rule"), (F.col("orders") / share).alias("orders"), (F.col("revenue") / share).alias("revenue"))
        .groupBy("model", "rule").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    total = F.sum("revenue").over(Window.partitionBy("model"))  # a row per method
    return earned.select(
        "model", F.when(F.col("rule") == 0, labels.fallback).otherwise(label_of("rule", labels.discovery)).alias("disco_action"),
        "orders", "revenue", F.try_divide("revenue", total).alias("revenue_share"),
    )


def session_outcomes(events: DataFrame, discovery: DataFrame, purchase_event: str = "purchase") -> DataFrame:
    """Per session: first_ts, last_ts, purchase_ts (NULL if it never buys) and the time of first use of each discovery rule."""
    rows = with_session(events, F.col("event_timestamp").alias("ts"), "event_name").where("session_id is not null")
    spans = rows.groupBy(*SESSION).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.min(F.when(F.col("event_name") == purchase_event, F.col("ts"))).alias("purchase_ts"),
    )
    uses = discovery.where("session_id is not null").groupBy(*SESSION).agg(
        *[F.min(F.when(F.col("rule") == r, F.col("ts"))).alias(f"use_{r}") for r in range(1, 5)]
    )
    return join_null_safe(spans, uses, SESSION, "left")


def shapley_earnings(sessions: dict[int, int], conversions: dict[int, int], methods: int) -> dict[int, float]:
    """What each method earns, by its bit, and plain navigation under 0.

    `sessions` and `conversions` count the sessions, and those that bought, per set of methods used. A set is
    worth its conversion rate. In every session a method earns what it adds to the methods before it, averaged
    over all orders in which those of the session can come.
    """
    worth = {s: conversions.get(s, 0) / n for s, n in sessions.items() if n}
    earned = {0: worth.get(0, 0.0) * sum(sessions.values())}
    for used, n in sessions.items():
        orders = list(permutations([1 << m for m in range(methods) if used >> m & 1]))
        for order in orders:
            before = 0
            for method in order:
                added = worth.get(before | method, 0.0) - worth.get(before, 0.0)
                earned[method] = earned.get(method, 0.0) + n * added / len(orders)
                before |= method
    return earned


def shapley_attribution(events: DataFrame, discovery: DataFrame, labels: LabelSet = JOURNEY_LABELS) -> DataFrame:
    """Conversions credited to discovery methods by what each adds to those it is combined with.

    Sessions are reduced to how many used each set of methods (before buying, if they buy) and how many
    of them bought: 16 rows at most, from which the credit follows.
    """
    until = F.coalesce("purchase_ts", F.lit((1 << 63) - 1))
    used = sum((F.coalesce((F.col(f"use_{r}") <= until).cast("int"), F.lit(0)) * (1 << (r - 1)) for r in range(1, 5)), F.lit(0))
    counts = session_outcomes(events, discovery).groupBy(used.alias("used")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count("purchase_ts").alias("bought")
    ).collect()
    sessions = {r.used: r.sessions for r in counts}
    earned = shapley_earnings(sessions, {r.used: r.bought for r in counts}, len(labels.discovery))
    rows = [(labels.fallback, sessions.get(0, 0), earned.pop(0))] if counts else []
    for method, conversions in earned.items():
        with_it = sum(n for s, n in sessions.items() if s & method)
        rows.append((labels.discovery[method.bit_length() - 1], with_it, conversions))
    return events.sparkSession.createDataFrame(rows, "disco_action string, sessions long, conversions double")


def purchase_time_curve(events: DataFrame, discovery: DataFrame, labels: LabelSet = JOURNEY_LABELS) -> DataFrame:
    """Share of sessions that have not bought yet, by seconds since their start and first discovery method.

    Kaplan-Meier estimate: sessions that end without buying count as at risk until their last event. The
    curves are built on counts per second, so their size follows the longest session, not the data.
    """
    first = F.least(*[F.when(F.col(f"use_{r}").isNotNull(), F.struct(F.col(f"use_{r}").alias("ts"), F.lit(r).alias("rule"))) for r in range(1, 5)])
    end = F.coalesce("purchase_ts", "last_ts")
    seconds = session_outcomes(events, discovery).select(
        F.coalesce(label_of(first["rule"], labels.discovery), F.lit(labels.fallback)).alias("disco_action"),
        F.expr("1").alias("one"), F.floor((end - F.col("first_ts")) / 1_000_000).alias("seconds"), "purchase_ts",
    ).groupBy("disco_action", "seconds").agg(F.sum("one").alias("sessions"), F.count("purchase_ts").alias("purchases"))
    method = Window.partitionBy("disco_action")
    later = method.orderBy(F.col("seconds").desc()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = method.orderBy("seconds").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = seconds.withColumn("at_risk", F.sum("sessions").over(later)).where("purchases > 0")
    return at_risk.select(
        "disco_action", "seconds", "at_risk", "purchases",
        F.product(1 - F.col("purchases") / F.col("at_risk")).over(earlier).alias("not_bought"),
    )

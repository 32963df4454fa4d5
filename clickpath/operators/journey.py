"""The journey table and the Sankey edge table.

journey rows = attributed funnel rows
             + session dimensions (one value per session id)
             + purchase metrics (one value per session id and sku)
             + one stage-marker column per funnel stage.

Dimensions and metrics come from one row per session id, built with partial
(map-side) aggregation. It is joined to the credited instants, which are narrow,
many-to-one from the large side, so Spark can split a hot session there at runtime
(adaptive skew join); nothing is broadcast that grows with the number of sessions.
Events are shuffled once: they meet their instants in ranges of session and time,
which is the order in which the table is stored. They keep their items in an array
until then; only the result has a row per item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.params import session_id, source_medium
from clickpath.operators.actions import discovery_rule, funnel_stage, label_of
from clickpath.operators.attribution import credited_instants, number_discoveries
from clickpath.rules import DEFAULT_RULES, JOURNEY_LABELS, SANKEY_LABELS, LabelSet, Rules, label_set
from clickpath.session import stage_table

DIMENSIONS = ["category", "region", "city", "source_medium", "campaign_name"]
MARKERS = ["impressions", "clicks", "pdpViews", "atw", "atb", "purchase"]
# Events behind each range of the journey: its rows are sorted in memory, however many there are in all.
EVENTS_PER_RANGE = 200_000

JOURNEY_COLUMNS = [
    "session_id",
    "user_pseudo_id",
    "hit_time",
    *DIMENSIONS,
    "disco_action",
    "funnel_action",
    *MARKERS,
    "sku",
    "revenue",
    "items",
]


def session_dimensions(events: DataFrame) -> DataFrame:
    """Per session id, the greatest non-NULL value of each dimension over all its events.

    The five maxima are independent, so a region and a city may come from
    different events. Browsers sharing a session id are pooled; events without a
    session id form one NULL group.
    """
    flat = events.select(
        session_id().alias("session_id"),
        F.col("device.category").alias("category"),
        F.col("geo.region").alias("region"),
        F.col("geo.city").alias("city"),
        source_medium().alias("source_medium"),
        F.col("traffic_source.name").alias("campaign_name"),
    )
    return flat.groupBy("session_id").agg(*[F.max(c).alias(c) for c in DIMENSIONS])


def purchase_metrics(events: DataFrame, purchase_event: str = "purchase") -> DataFrame:
    """Per (session id, sku) of purchase items: summed order revenue and quantity records.

    revenue is the event-level order total, repeated for every item and every
    repeated event, so it is not additive over skus. items counts item rows
    whose event carries a quantity, not units.
    """
    rows = events.where(F.col("event_name") == F.lit(purchase_event)).select(
        session_id().alias("session_id"),
        F.col("ecommerce.purchase_revenue").alias("revenue"),
        F.col("ecommerce.total_item_quantity").alias("quantity"),
        F.explode("items.item_id").alias("sku"),
    )
    return rows.groupBy("session_id", "sku").agg(
        F.sum("revenue").alias("revenue"), F.count("quantity").alias("items")
    )


def stage_markers(stage: str = "stage", session: str = "session_id") -> list:
    """Six columns holding the session id on rows of that stage, else NULL."""
    return [F.when(F.col(stage) == i, F.col(session)).alias(m) for i, m in enumerate(MARKERS, start=1)]


def core_columns(rules: Rules = DEFAULT_RULES) -> list:
    """Everything the journey reads of an event; skus, revenue and quantity only on the events that use them."""
    stage = funnel_stage(rules)
    is_purchase = stage == len(rules.funnel_events)
    return [
        F.col("user_pseudo_id"),
        session_id().alias("session_id"),
        F.col("event_timestamp").alias("ts"),
        discovery_rule(rules).alias("rule"),
        stage.alias("stage"),
        F.when(stage.isNotNull(), F.col("items.item_id")).alias("skus"),
        F.col("device.category").alias("category"),
        F.col("geo.region").alias("region"),
        F.col("geo.city").alias("city"),
        source_medium().alias("source_medium"),
        F.col("traffic_source.name").alias("campaign_name"),
        F.when(is_purchase, F.col("ecommerce.purchase_revenue")).alias("revenue"),
        F.when(is_purchase, F.col("ecommerce.total_item_quantity")).alias("quantity"),
    ]


def event_core(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One narrow row per event with everything the journey needs; the nested record is parsed once here."""
    return events.select(*core_columns(rules))


def core_discovery(core: DataFrame) -> DataFrame:
    return core.where(F.col("rule").isNotNull()).select("user_pseudo_id", "session_id", "ts", "rule")


def core_funnel(core: DataFrame) -> DataFrame:
    return core.where(F.col("stage").isNotNull() & F.col("session_id").isNotNull()).select(
        "user_pseudo_id", "session_id", "ts", "stage", F.explode("skus").alias("sku")
    )


def core_funnel_events(core: DataFrame) -> DataFrame:
    """The same rows before their items are unfolded: one per event that has any."""
    return core.where(F.col("stage").isNotNull() & F.col("session_id").isNotNull() & (F.size("skus") > 0)).select(
        "user_pseudo_id", "session_id", "ts", "stage", "skus"
    )


def core_dimensions(core: DataFrame) -> DataFrame:
    return core.groupBy("session_id").agg(*[F.max(c).alias(c) for c in DIMENSIONS])


def core_purchase_metrics(core: DataFrame, purchase_stage: int) -> DataFrame:
    rows = core.where(F.col("stage") == purchase_stage).select(
        "session_id", "revenue", "quantity", F.explode("skus").alias("sku")
    )
    return rows.groupBy("session_id", "sku").agg(
        F.sum("revenue").alias("revenue"), F.count("quantity").alias("items")
    )


def compact_core(core: DataFrame) -> DataFrame:
    """A smaller core with the same journey: events that act, and one row per session with its dimensions."""
    acting = core.where("rule is not null or (stage is not null and session_id is not null)")
    acting = acting.withColumns({d: F.lit(None).cast("string") for d in DIMENSIONS})
    return acting.unionByName(core_dimensions(core.where("session_id is not null")), allowMissingColumns=True)


def core_sessions(core: DataFrame, purchase_stage: int) -> DataFrame:
    """Per session id its dimensions and `bought`, the purchase metrics by sku (NULL without purchases)."""
    known = core.where(F.col("session_id").isNotNull())
    metrics = core_purchase_metrics(known, purchase_stage).where(F.col("sku").isNotNull())
    entry = F.struct("sku", F.struct("revenue", "items"))
    bought = metrics.groupBy("session_id").agg(F.map_from_entries(F.collect_list(entry)).alias("bought"))
    return core_dimensions(known).join(bought, "session_id", "left")


def journey_rows(
    events: DataFrame, rules: Rules = DEFAULT_RULES, labels: LabelSet | str = "journey"
) -> DataFrame:
    """The 19-column journey table (unsorted) over `events`.

    Events are expected to be restricted to the wanted shards already. The
    nested events are read once into a narrow core table (written under the
    checkpoint folder); discovery rows, funnel rows, session dimensions and
    purchase metrics all read that core.
    """
    core = stage_table(event_core(events, rules), "journey-core")
    return journey_of_core(core, number_discoveries(core_discovery(core)), rules, labels)


def journey_of_core(
    core: DataFrame, numbered: DataFrame, rules: Rules = DEFAULT_RULES, labels: LabelSet | str = "journey"
) -> DataFrame:
    """Journey rows of the sessions in `core`, whose discovery actions come numbered (lvl_1_rn) in `numbered`.

    They come in ranges of session_id and hit_time, so ordering by these shuffles nothing. `core` is read several
    times and counted first, so it should be stored: larger cores are cut into more ranges, not into larger ones.
    """
    labels = label_set(labels)
    ranges = core.count() // EVENTS_PER_RANGE + 1
    funnel = core_funnel_events(core)
    sessions = core_sessions(core, len(rules.funnel_events))
    instants = credited_instants(funnel, numbered).join(sessions, "session_id", "left").select(
        "session_id", "ts", F.struct("rules", *DIMENSIONS, "bought").alias("credit")
    )
    place = ["session_id", "hit_time"]
    met = (
        funnel.where(F.col("ts").isNotNull()).unionByName(instants, allowMissingColumns=True)
        .withColumn("hit_time", F.timestamp_micros("ts")).drop("ts").repartitionByRange(ranges, *place)
        .withColumn("credit", F.first("credit", ignorenulls=True).over(Window.partitionBy(*place)))
        .where(F.col("stage").isNotNull())
    )
    enriched = met.select(*place, "user_pseudo_id", "stage", "skus", "credit.*").withColumn("rule", F.explode("rules"))
    return enriched.withColumn("sku", F.explode("skus")).select(
        "session_id",
        "user_pseudo_id",
        "hit_time",
        *DIMENSIONS,
        F.coalesce(label_of("rule", labels.discovery), F.lit(labels.fallback)).alias("disco_action"),
        label_of("stage", labels.stages).alias("funnel_action"),
        *stage_markers(),
        "sku",
        F.col("bought")[F.col("sku")]["revenue"].alias("revenue"),
        F.col("bought")[F.col("sku")]["items"].alias("items"),
    )


def order_journey(journey: DataFrame) -> DataFrame:
    """Journey rows ordered by session id, then time (ties in any order)."""
    return journey.orderBy("session_id", "hit_time")


def sankey_rollup(journey: DataFrame) -> DataFrame:
    """Roll journey rows built with Sankey labels into weighted discovery-to-stage edges.

    Groups by sku, discovery action, stage and the five dimensions (NULL is a
    group value). The target node is fixed by the source stage: product views
    lead to basket adds and basket adds to purchases; other stages have none.
    """
    keys = ["sku", "disco_action", "funnel_action", *DIMENSIONS]
    edges = journey.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("action_units"),
        F.sum("items").alias("units_sold"),
        F.sum("revenue").alias("revenue"),
    )
    disco, stage = F.col("disco_action"), F.col("funnel_action")
    return edges.select(
        "sku",
        "action_units",
        "disco_action",
        F.concat(disco, F.lit(" "), stage).alias("from_variable"),
        F.when(stage == "pdpView", F.concat(disco, F.lit(" atb")))
        .when(stage == "atb", F.concat(disco, F.lit(" purchase")))
        .alias("to_variable"),
        *DIMENSIONS,
        "units_sold",
        "revenue",
    )


def relabelled(journey: DataFrame, old: LabelSet, new: LabelSet) -> DataFrame:
    """Journey rows with the labels of another preset; which rows there are does not depend on labels."""
    def translated(column: str, before: tuple[str, ...], after: tuple[str, ...]) -> Column:
        return F.get(F.array(*map(F.lit, after)), F.array_position(F.array(*map(F.lit, before)), F.col(column)).cast("int") - 1)

    return journey.withColumns({
        "disco_action": translated("disco_action", (*old.discovery, old.fallback), (*new.discovery, new.fallback)),
        "funnel_action": translated("funnel_action", old.stages, new.stages),
    })


def sankey_of_journey(journey: DataFrame) -> DataFrame:
    """The Sankey edge table of journey rows with journey labels, without attributing the events again."""
    return sankey_rollup(relabelled(journey, JOURNEY_LABELS, SANKEY_LABELS))


def sankey_rows(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The 12-column Sankey edge table over `events` (journey with Sankey labels, rolled up)."""
    return sankey_rollup(journey_rows(events, rules, "sankey"))


def sankey_links(sankey: DataFrame) -> DataFrame:
    """Total edge weight per (source, target) node pair, for drawing the flow diagram."""
    return (
        sankey.where(F.col("to_variable").isNotNull())
        .groupBy("from_variable", "to_variable")
        .agg(F.sum("action_units").alias("value"))
    )

"""Classification of events into discovery actions and funnel stages.

Discovery rules and funnel stages are identified by their 1-based position in
rule order (landing on a listing page, landing on a product page, promotion
click, site search) and in funnel order (impression to purchase). Labels are
attached only at the edges, so every label preset yields the same rows.

The `*_rows` functions are the narrow internal forms (event time kept as epoch
microseconds, which is what the attribution joins compare); the others are the
public, labelled forms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.functions.params import (
    PAGE_LOCATION_KEY,
    PAGE_TITLE_KEY,
    hit_time,
    landing_param,
    session_id,
)
from clickpath.rules import DEFAULT_RULES, JOURNEY_LABELS, SANKEY_LABELS, LabelSet, Rules


def label_of(index: str | Column, labels: tuple[str, ...]) -> Column:
    """Label text for a 1-based rule or stage index."""
    index = F.col(index) if isinstance(index, str) else index
    return F.get(F.array(*[F.lit(v) for v in labels]), index - 1)


def discovery_rule(rules: Rules = DEFAULT_RULES) -> Column:
    """Rule number 1-4 of an event, NULL when it is no discovery action.

    The product-page landing tests the title explicitly, so a NULL title blocks
    both landings (NOT LIKE on NULL is not true).
    """
    name = F.col("event_name")
    is_start = name == F.lit(rules.session_start)
    title = landing_param(PAGE_TITLE_KEY, is_start)
    url = landing_param(PAGE_LOCATION_KEY, is_start)
    listing = title.contains(rules.listing_title_text)
    return (
        F.when(is_start & listing, 1)
        .when(is_start & url.contains(rules.product_url_text) & ~listing, 2)
        .when(name == F.lit(rules.select_promotion), 3)
        .when(name == F.lit(rules.view_search_results), 4)
    )


def funnel_stage(rules: Rules = DEFAULT_RULES) -> Column:
    """Stage number 1-6 of an event by its name, NULL for other events."""
    name = F.col("event_name")
    stage = None
    for number, names in enumerate(rules.funnel_events, start=1):
        cond = name.isin(*names)
        stage = F.when(cond, number) if stage is None else stage.when(cond, number)
    return stage


def discovery_rows(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Discovery actions as (user_pseudo_id, session_id, ts, rule); NULL sessions kept."""
    return (
        events.where(F.col("event_name").isin(*rules.discovery_event_names))
        .select(
            "user_pseudo_id",
            session_id().alias("session_id"),
            F.col("event_timestamp").alias("ts"),
            discovery_rule(rules).alias("rule"),
        )
        .where(F.col("rule").isNotNull())
    )


def funnel_rows(
    events: DataFrame, rules: Rules = DEFAULT_RULES, keep_null_sessions: bool = False
) -> DataFrame:
    """Funnel actions as (user_pseudo_id, session_id, ts, stage, sku), one row per item.

    Rows without a session id are dropped before anything is shuffled, since
    they can never be attributed; the action log keeps them.
    """
    base = events.where(F.col("event_name").isin(*rules.funnel_event_names)).select(
        "user_pseudo_id",
        session_id().alias("session_id"),
        F.col("event_timestamp").alias("ts"),
        funnel_stage(rules).alias("stage"),
        F.explode("items.item_id").alias("sku"),
    )
    return base if keep_null_sessions else base.where(F.col("session_id").isNotNull())


def discovery_actions(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The four discovery actions with both their journey and Sankey labels."""
    return discovery_rows(events, rules).select(
        "user_pseudo_id",
        "session_id",
        hit_time("ts").alias("hit_time"),
        label_of("rule", JOURNEY_LABELS.discovery).alias("disco_action"),
        label_of("rule", SANKEY_LABELS.discovery).alias("sankey_label"),
    )


def funnel_actions(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The six funnel stages, one row per event item with a known session."""
    return funnel_rows(events, rules).select(
        "user_pseudo_id",
        "session_id",
        hit_time("ts").alias("hit_time"),
        label_of("stage", JOURNEY_LABELS.stages).alias("funnel_action"),
        label_of("stage", SANKEY_LABELS.stages).alias("sankey_stage"),
        "sku",
    )


def action_log(
    events: DataFrame, rules: Rules = DEFAULT_RULES, labels: LabelSet = JOURNEY_LABELS
) -> DataFrame:
    """Discovery and funnel actions stacked in one shape; '' marks what does not apply."""
    discovery = discovery_rows(events, rules).select(
        "user_pseudo_id",
        "session_id",
        hit_time("ts").alias("hit_time"),
        label_of("rule", labels.discovery).alias("disco_action"),
        F.lit("").alias("funnel_action"),
        F.lit("").alias("sku"),
    )
    funnel = funnel_rows(events, rules, keep_null_sessions=True).select(
        "user_pseudo_id",
        "session_id",
        hit_time("ts").alias("hit_time"),
        F.lit("").alias("disco_action"),
        label_of("stage", labels.stages).alias("funnel_action"),
        "sku",
    )
    return discovery.unionByName(funnel)

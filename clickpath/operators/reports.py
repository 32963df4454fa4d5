"""Reports over the journey and Sankey tables.

Every report is one or two aggregations with partial (map-side) aggregation.
`by` defaults to the discovery method and accepts any journey column or sku;
NULL forms its own group. Distinct-session counts per stage are computed from
one distinct (group, stage, session) set instead of six separate distinct
aggregates, which would expand every row six times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.rules import JOURNEY_LABELS

STAGE_SESSION_COLUMNS = [
    "impression_sessions",
    "click_sessions",
    "pdp_view_sessions",
    "wishlist_sessions",
    "basket_sessions",
    "purchase_sessions",
]
STAGE_ROW_COLUMNS = [
    "impression_rows",
    "click_rows",
    "pdp_view_rows",
    "wishlist_rows",
    "basket_rows",
    "purchase_rows",
]
PURCHASE = JOURNEY_LABELS.stages[5]
PDP_VIEW = JOURNEY_LABELS.stages[2]


def _by(by: list[str] | str | None) -> list[str]:
    if by is None:
        return ["disco_action"]
    return [by] if isinstance(by, str) else list(by)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def with_share(groups: DataFrame, count_col: str, share_col: str = "share") -> DataFrame:
    """Add count_col divided by the total of count_col over all groups.

    The total is one row, joined on a constant key and broadcast (its size is
    exactly one row), so the groups are never gathered into one partition.
    """
    total = groups.agg(F.sum(count_col).alias("_total")).withColumn("_k", F.lit(1))
    out = groups.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k", "inner")
    return out.withColumn(share_col, ratio(F.col(count_col), F.col("_total"))).drop("_k", "_total")


def stage_sessions(journey: DataFrame, by: list[str] | str | None = None) -> DataFrame:
    """Distinct sessions at each of the six funnel stages per group."""
    keys = _by(by)
    distinct = journey.where(F.col("session_id").isNotNull()).select(
        *keys, "funnel_action", "session_id"
    ).distinct()
    return distinct.groupBy(*keys).agg(
        *[
            F.count_if(F.col("funnel_action") == F.lit(stage)).alias(name)
            for stage, name in zip(JOURNEY_LABELS.stages, STAGE_SESSION_COLUMNS)
        ]
    )


def discovery_volume(journey: DataFrame, by: list[str] | str | None = None) -> DataFrame:
    """Rows, distinct sessions and share of all rows per group."""
    keys = _by(by)
    groups = journey.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("session_id").alias("sessions")
    )
    return with_share(groups, "rows")


def funnel_summary(journey: DataFrame, by: list[str] | str | None = None) -> DataFrame:
    """Distinct sessions reaching each funnel stage per group (stage order not enforced)."""
    return stage_sessions(journey, by)


def conversion_rate(journey: DataFrame, by: list[str] | str | None = None) -> DataFrame:
    """Purchasing sessions over product-view sessions per group; may exceed 1."""
    keys = _by(by)
    s = stage_sessions(journey, keys)
    return s.select(
        *keys,
        "pdp_view_sessions",
        "purchase_sessions",
        ratio(F.col("purchase_sessions"), F.col("pdp_view_sessions")).alias("conversion_rate"),
    )


def revenue_per_unit(journey: DataFrame, by: list[str] | str | None = None) -> DataFrame:
    """Revenue over recorded units on purchase rows per group (values as the journey holds them)."""
    keys = _by(by)
    g = journey.where(F.col("funnel_action") == PURCHASE).groupBy(*keys).agg(
        F.sum("revenue").alias("revenue"), F.sum("items").alias("units")
    )
    return g.withColumn("revenue_per_unit", ratio(F.col("revenue"), F.col("units")))


def value_per_purchase(journey: DataFrame, by: list[str] | str | None = None) -> DataFrame:
    """Purchase-row revenue per purchasing session per group."""
    keys = _by(by)
    g = journey.where(F.col("funnel_action") == PURCHASE).groupBy(*keys).agg(
        F.sum("revenue").alias("revenue"), F.count_distinct("session_id").alias("purchase_sessions")
    )
    return g.withColumn("value_per_purchase", ratio(F.col("revenue"), F.col("purchase_sessions")))


def pdp_volume_rank(journey: DataFrame, by: list[str] | str | None = None) -> DataFrame:
    """Groups ranked by product-view rows, highest first; ties share a rank.

    The ranking window runs over the aggregated groups (one row per method),
    not over journey rows.
    """
    keys = _by(by)
    g = journey.groupBy(*keys).agg(F.count("pdpViews").alias("pdp_views"))
    return g.withColumn("pdp_rank", F.rank().over(Window.orderBy(F.col("pdp_views").desc())))


def discovery_pdp_views(attributed: DataFrame) -> DataFrame:
    """Product-detail views credited to each discovery method (filtered after attribution)."""
    return (
        attributed.where(F.col("funnel_action") == PDP_VIEW)
        .groupBy("disco_action")
        .agg(F.count(F.lit(1)).alias("pdp_views"))
    )


def channel_landing_drivers(journey: DataFrame) -> DataFrame:
    """Listing- and product-page landings by channel and campaign, with downstream sessions."""
    landings = JOURNEY_LABELS.discovery[:2]
    return (
        journey.where(F.col("disco_action").isin(*landings))
        .groupBy("disco_action", "source_medium", "campaign_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("session_id").alias("sessions"),
            F.count_distinct("pdpViews").alias("pdp_view_sessions"),
            F.count_distinct("purchase").alias("purchase_sessions"),
        )
    )


def channel_funnel_report(journey: DataFrame) -> DataFrame:
    """Distinct sessions at each funnel stage per discovery method, channel and campaign."""
    return stage_sessions(journey, ["disco_action", "source_medium", "campaign_name"])


def _stage_rows() -> list[Column]:
    return [
        F.count_if(F.col("funnel_action") == F.lit(stage)).alias(name)
        for stage, name in zip(JOURNEY_LABELS.stages, STAGE_ROW_COLUMNS)
    ]


def sku_funnel_report(journey: DataFrame) -> DataFrame:
    """Stage volumes and purchase metrics per (sku, discovery method)."""
    return journey.groupBy("sku", "disco_action").agg(
        *_stage_rows(),
        F.count_distinct("purchase").alias("purchase_sessions"),
        F.sum(F.when(F.col("funnel_action") == PURCHASE, F.col("revenue"))).alias("revenue"),
    )


def category_funnel_report(journey: DataFrame, products: DataFrame) -> DataFrame:
    """Stage volumes per (product category, discovery method) using the catalog.

    The catalog is joined by exact sku; Spark broadcasts it only when its
    measured size is under the broadcast threshold.
    """
    catalog = products.select(F.col("item_id").alias("sku"), "item_category")
    tagged = journey.join(catalog, "sku", "left")
    return tagged.groupBy("item_category", "disco_action").agg(
        *_stage_rows(), F.count_distinct("purchase").alias("purchase_sessions")
    )


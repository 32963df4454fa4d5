"""The tables that a reporting tool connects to, built from one journey and published together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators import journey as J
from clickpath.operators import reports as R
from clickpath.sources.tables import commit, read_version, table_location, take_names, write_version

JOURNEY_TABLE = "journey_grouped"
SANKEY_TABLE = "sankey_grouped"


def reports_of(journey: DataFrame, sankey: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Every report by its table name, read from the stored journey and Sankey tables."""
    return {
        "discovery_volume": R.discovery_volume(journey),
        "funnel_summary": R.funnel_summary(journey),
        "conversion_rate": R.conversion_rate(journey),
        "revenue_per_unit": R.revenue_per_unit(journey),
        "value_per_purchase": R.value_per_purchase(journey),
        "pdp_volume_rank": R.pdp_volume_rank(journey),
        "sankey_links": J.sankey_links(sankey),
        "channel_landing_drivers": R.channel_landing_drivers(journey),
        "channel_funnel_report": R.channel_funnel_report(journey),
        "sku_funnel_report": R.sku_funnel_report(journey),
        "category_funnel_report": R.category_funnel_report(journey, products),
    }


def publish_tables(journey: DataFrame, products: DataFrame, properties: dict) -> DataFrame:
    """Store the journey, its Sankey edges and all reports, then let their names show them.

    Everything is written before the first name changes, so a run that fails or is stopped while writing
    leaves the old set as it was. The names follow in quick succession and go back if one cannot be taken.
    `properties` are recorded with the journey. Returns table_name and the rows found under that name.
    """
    spark = journey.sparkSession
    written = {JOURNEY_TABLE: write_version(J.order_journey(journey), table_location(spark, JOURNEY_TABLE))}
    stored = read_version(spark, written[JOURNEY_TABLE])
    written[SANKEY_TABLE] = write_version(J.sankey_of_journey(stored), table_location(spark, SANKEY_TABLE))
    for name, report in reports_of(stored, read_version(spark, written[SANKEY_TABLE]), products).items():
        written[name] = write_version(report, table_location(spark, name))
    with take_names(spark, {name: version.data_path for name, version in written.items()}):
        commit(spark, written[JOURNEY_TABLE], properties)
    return published_rows(spark, list(written))


def published_rows(spark: SparkSession, names: list[str]) -> DataFrame:
    """The number of rows that reading each named table gives."""
    counts = [spark.table(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n in names]
    return reduce(DataFrame.unionAll, counts)

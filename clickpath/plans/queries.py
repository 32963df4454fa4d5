"""Named queries over an export folder.

Each function takes a SparkSession and the folder that holds the export's
tables (`web_events.parquet`, `intraday_events.parquet`, `products.parquet`,
`promotions.parquet`) and returns a DataFrame. Shard ranges default to the
range the attribution was designed for; every function accepts others.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators import actions as A
from clickpath.operators import alerts as AL
from clickpath.operators import attribution as AT
from clickpath.operators import credit as CR
from clickpath.operators import curation as CU
from clickpath.operators import events as EV
from clickpath.operators import graph as GR
from clickpath.operators import patterns as PA
from clickpath.operators import journey as J
from clickpath.operators import approx as AP
from clickpath.operators import reach as RE
from clickpath.operators import repair as RP
from clickpath.operators import reports as R
from clickpath.operators import search as SH
from clickpath.operators import sessions as SE
from clickpath.rules import DEFAULT_END, DEFAULT_START, DEFAULT_RULES
from clickpath.sources.events import dedupe_events as dedupe
from clickpath.sources.events import merge_intraday_events as merge_intraday
from clickpath.sources.events import (
    read_event_shards,
    read_products,
    read_promotions,
    restrict_shard_dates,
)
from clickpath.plans.publish import publish_tables
from clickpath.plans.refresh import refresh_journey
from clickpath.session import stage_table, stream_checkpoint_root
from clickpath.streaming import jobs as ST
from clickpath.sources.tables import commit_properties, read_table, replace_parts, replace_table, table_location


def table_path(data_dir: str, name: str) -> str:
    """Path of one export table inside `data_dir`."""
    return os.path.join(data_dir, f"{name}.parquet")


def all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the daily export, all shards."""
    return read_event_shards(spark, table_path(data_dir, "web_events"))


def events_in_range(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """The daily export restricted to the shards [start, end]."""
    return restrict_shard_dates(all_events(spark, data_dir), start, end)


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_products(spark, table_path(data_dir, "products"))


def promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_promotions(spark, table_path(data_dir, "promotions"))


# Sources -------------------------------------------------------------------


def read_event_shards_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily export with its declared schema; each row shows its shard suffix."""
    return all_events(spark, data_dir)


def restrict_shard_dates_query(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """The daily export's rows of shards [start, end], chosen by shard suffix."""
    return events_in_range(spark, data_dir, start, end)


# Projections ---------------------------------------------------------------


def event_session_ids(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Each event's supplied session id from its parameter array."""
    return EV.event_session_ids(events_in_range(spark, data_dir, start, end))


def landing_pages(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Each session start with its lower-cased landing page title and URL."""
    return EV.landing_pages(events_in_range(spark, data_dir, start, end))


def item_events(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """One row per event and item, with the event's order totals on every item."""
    return EV.item_events(events_in_range(spark, data_dir, start, end))


def event_context(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """One flat row per event: device class, place, channel, campaign and landing page."""
    return EV.event_context(events_in_range(spark, data_dir, start, end))


def flatten_event_params(spark, data_dir):
    """One row per event parameter, with its 1-based position and values."""
    return EV.flatten_event_params(all_events(spark, data_dir))


# Classification --------------------------------------------------------------


def discovery_actions(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """The four discovery actions with their journey and Sankey labels."""
    return A.discovery_actions(events_in_range(spark, data_dir, start, end))


def funnel_actions(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """The six funnel stages, one row per event item with a known session."""
    return A.funnel_actions(events_in_range(spark, data_dir, start, end))


def action_log(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Discovery and funnel actions stacked in one shape; '' marks what does not apply."""
    return A.action_log(events_in_range(spark, data_dir, start, end))


# Attribution ---------------------------------------------------------------


def _funnel_and_discovery(spark, data_dir, start, end):
    """Funnel and discovery rows read from one staged parse of the nested events."""
    core = stage_table(J.event_core(events_in_range(spark, data_dir, start, end), DEFAULT_RULES), "core")
    return J.core_funnel(core), J.core_discovery(core)


def number_discoveries(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Each browser's discovery actions numbered in time order across its sessions."""
    events = events_in_range(spark, data_dir, start, end)
    numbered = AT.number_discoveries(A.discovery_rows(events, DEFAULT_RULES))
    return numbered.select(
        "user_pseudo_id",
        "session_id",
        F.timestamp_micros("ts").alias("hit_time"),
        A.label_of("rule", AT.JOURNEY_LABELS.discovery).alias("disco_action"),
        "lvl_1_rn",
    )


def anchored_funnel_ranks(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Each funnel row with the discovery number that anchors or last anchored it in its session."""
    funnel, discovery = _funnel_and_discovery(spark, data_dir, start, end)
    return AT.anchored_funnel_ranks(funnel, discovery)


def discovery_lookup(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Distinct discovery labels behind each session's discovery numbers."""
    events = events_in_range(spark, data_dir, start, end)
    lookup = AT.discovery_lookup_rows(AT.number_discoveries(A.discovery_rows(events)))
    return lookup.select(
        "session_id",
        "lvl_1_rank",
        A.label_of("rule", AT.JOURNEY_LABELS.discovery).alias("disco_action"),
    )


def attribute_actions(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END, labels="journey"):
    """Every funnel row credited to a discovery action, else to plain navigation."""
    funnel, discovery = _funnel_and_discovery(spark, data_dir, start, end)
    return AT.attribute_actions(funnel, discovery, labels)


def last_touch_attribution(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Each funnel row credited to the latest discovery action at or before it in its session."""
    funnel, discovery = _funnel_and_discovery(spark, data_dir, start, end)
    return AT.labelled(AT.last_touch_rows(funnel, discovery), "journey")


def first_touch_attribution(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Each funnel row credited to the first discovery action of its browser's session."""
    funnel, discovery = _funnel_and_discovery(spark, data_dir, start, end)
    return AT.labelled(AT.first_touch_rows(funnel, discovery), "journey")


def linear_attribution(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Purchases and revenue split equally over the discovery methods used before buying."""
    events = events_in_range(spark, data_dir, start, end)
    purchases = events.where(F.col("event_name") == "purchase").select(
        "user_pseudo_id",
        EV.session_id().alias("session_id"),
        F.col("event_timestamp").alias("ts"),
        F.col("ecommerce.purchase_revenue").alias("revenue"),
    ).where(F.col("session_id").isNotNull())
    return AT.linear_credit(purchases, A.discovery_rows(events))


def attribution_model_comparison(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Orders and revenue that each discovery method earns under four attribution models."""
    orders = stage_table(CR.orders_by_place(events_in_range(spark, data_dir, start, end)), "orders")
    return CR.model_comparison(orders, *_funnel_and_discovery(spark, data_dir, start, end))


def shapley_attribution(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Conversions credited to discovery methods by what each adds to the others."""
    events = events_in_range(spark, data_dir, start, end)
    return CR.shapley_attribution(events, A.discovery_rows(events))


def purchase_time_curve(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Share of sessions that have not bought yet, by time and first discovery method."""
    events = events_in_range(spark, data_dir, start, end)
    return CR.purchase_time_curve(events, A.discovery_rows(events))


def frequent_action_sequences(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END, least_percent=5):
    """Sequences of actions, gaps allowed, that at least 5 % of the sessions share, and how many of those sessions buy."""
    return PA.frequent_sequences(*_funnel_and_discovery(spark, data_dir, start, end), least_percent)


# Journey and Sankey ----------------------------------------------------------


def session_dimensions(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """One device class, region, city, channel and campaign per session id."""
    return J.session_dimensions(events_in_range(spark, data_dir, start, end))


def purchase_metrics(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Summed order revenue and quantity records per session and purchased sku."""
    return J.purchase_metrics(events_in_range(spark, data_dir, start, end))


def journey(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END, labels="journey"):
    """Journey rows (not stored) over the shard range."""
    return J.journey_rows(events_in_range(spark, data_dir, start, end), DEFAULT_RULES, labels)


def journey_table(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END, target=None):
    """Build the journey table, store it (atomic replace, sorted) and return the stored rows."""
    name = None if target else "journey_grouped"
    target = target or table_location(spark, name)
    source = _journey_source(spark, data_dir, start, end)
    rows = J.order_journey(journey(spark, data_dir, start, end))
    replace_table(rows, target, source, name)
    return read_table(spark, target)


def _journey_source(spark, data_dir, start, end) -> dict:
    """What a journey is built from: the shard range and the export's files, by path, size and time of change.

    This lists the files and opens none. A shard that is exported again is another file.
    """
    path = table_path(data_dir, "web_events")
    files = spark.read.format("binaryFile").options(recursiveFileLookup=True, pathGlobFilter="*.parquet").load(path)
    known = files.select("length", F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)").alias("file"))
    n, size, mark = known.agg(F.count(F.lit(1)), F.sum("length"), F.sum("file").cast("string")).first()
    return {"export": path, "start": start, "end": end, "files": [n, size, mark]}


def _current_journey(spark, data_dir, start, end):
    """The stored journey table if it still belongs to the export and the range, else None."""
    target = table_location(spark, "journey_grouped")
    current = commit_properties(spark, target) == _journey_source(spark, data_dir, start, end)
    return read_table(spark, target) if current else None


def stored_journey(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """The stored journey table; built first where it is missing or the export's files have changed."""
    current = _current_journey(spark, data_dir, start, end)
    return journey_table(spark, data_dir, start, end) if current is None else current


def sankey_table(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END, target=None):
    """Build the Sankey edge table, store it (atomic replace) and return the stored rows.

    The stored journey table is rolled up where it is current; else the events are attributed.
    """
    name = None if target else "sankey_grouped"
    target = target or table_location(spark, name)
    current = _current_journey(spark, data_dir, start, end)
    if current is None:
        rows = J.sankey_rows(events_in_range(spark, data_dir, start, end))
    else:
        rows = J.sankey_of_journey(current)
    replace_table(rows, target, {"start": start, "end": end}, name)
    return read_table(spark, target)


def replace_result_table(spark, data_dir, name="journey_result", target=None):
    """Store the journey rows as a named table (created or wholly replaced) and read it back."""
    target = target or table_location(spark, name)
    replace_table(journey(spark, data_dir), target, {"source": "journey"}, name)
    return spark.table(name)


def sankey_links(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Total Sankey edge weight per source and target node."""
    return J.sankey_links(J.sankey_rows(events_in_range(spark, data_dir, start, end)))


# Reports -------------------------------------------------------------------


def discovery_pdp_views(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Product-detail views credited to each discovery method."""
    return R.discovery_pdp_views(attribute_actions(spark, data_dir, start, end))


def discovery_volume(spark, data_dir, by=None):
    """Journey rows, distinct sessions and share of all rows per discovery method."""
    return R.discovery_volume(stored_journey(spark, data_dir), by)


def funnel_summary(spark, data_dir, by=None):
    """Distinct sessions at each funnel stage per discovery method."""
    return R.funnel_summary(stored_journey(spark, data_dir), by)


def conversion_rate(spark, data_dir, by=None):
    """Purchasing sessions over product-view sessions per discovery method."""
    return R.conversion_rate(stored_journey(spark, data_dir), by)


def revenue_per_unit(spark, data_dir, by=None):
    """Revenue per recorded unit on purchase rows per discovery method."""
    return R.revenue_per_unit(stored_journey(spark, data_dir), by)


def value_per_purchase(spark, data_dir, by=None):
    """Purchase revenue per purchasing session per discovery method."""
    return R.value_per_purchase(stored_journey(spark, data_dir), by)


def pdp_volume_rank(spark, data_dir, by=None):
    """Discovery methods ranked by the product-detail views credited to them."""
    return R.pdp_volume_rank(stored_journey(spark, data_dir), by)


def channel_landing_drivers(spark, data_dir):
    """Listing- and product-page landings by channel and campaign, with later views and purchases."""
    return R.channel_landing_drivers(stored_journey(spark, data_dir))


def sku_funnel_report(spark, data_dir):
    """Stage volumes and purchase metrics per sku and discovery method."""
    return R.sku_funnel_report(stored_journey(spark, data_dir))


def category_funnel_report(spark, data_dir):
    """Journey stage volumes per product category and discovery method."""
    return R.category_funnel_report(stored_journey(spark, data_dir), products(spark, data_dir))


def channel_funnel_report(spark, data_dir):
    """Sessions at each journey stage by traffic channel and campaign for every discovery method."""
    return R.channel_funnel_report(stored_journey(spark, data_dir))


def publish_reporting_tables(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Publish the journey, its Sankey edges and all reports as named tables for a reporting tool."""
    source = _journey_source(spark, data_dir, start, end)
    return publish_tables(journey(spark, data_dir, start, end), products(spark, data_dir), source)


# Data quality ---------------------------------------------------------------


def curated_events(spark, data_dir, days=None, clean_target=None, quarantine_target=None):
    """Both exports as one clean, flat event table stored by day; failing rows and re-sent orders are set aside.

    With `days` (event dates, yyyyMMdd) only those days of both stored tables are replaced. Returns the clean table.
    """
    clean_target = clean_target or table_location(spark, "events_curated")
    quarantine_target = quarantine_target or table_location(spark, "events_curated_quarantine")
    raw = merge_intraday_events(spark, data_dir)
    wanted = raw if days is None else raw.where(CU.day_part(F.col("event_date")).isin(days))
    checked = stage_table(CU.mark_resent_orders(CU.checked_rows(wanted), CU.first_sendings(raw)), "checked-events")
    for rows, target in ((CU.quarantined_rows(checked), quarantine_target), (CU.clean_rows(checked), clean_target)):
        replace_parts(rows.repartitionByRange("part", "hit_time"), target, days, {"source": data_dir})
    return read_table(spark, clean_target)


def collection_alerts(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Days on which a kind of event stopped arriving or dropped sharply."""
    return AL.collection_alerts(events_in_range(spark, data_dir, start, end), start)


def dedupe_events(spark, data_dir):
    """The daily export without exact repeat rows."""
    return dedupe(all_events(spark, data_dir))


def merge_intraday_events(spark, data_dir):
    """Daily rows plus intraday rows of the shards the daily export does not have."""
    intraday = read_event_shards(spark, table_path(data_dir, "intraday_events"))
    return merge_intraday(all_events(spark, data_dir), intraday)


# Sessions and behaviour -------------------------------------------------------


def session_summary(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Time span, events, page views, engagement and purchases per session."""
    return SE.session_summary(events_in_range(spark, data_dir, start, end))


def gap_sessionization(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Sessions rebuilt from 30-minute inactivity gaps per browser."""
    return SE.gap_sessionization(events_in_range(spark, data_dir, start, end))


def landing_page_report(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Sessions, bounces and bounce rate per landing page."""
    return SE.landing_page_report(events_in_range(spark, data_dir, start, end))


def exit_page_report(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Pages on which sessions end, with their share of sessions."""
    return SE.exit_page_report(events_in_range(spark, data_dir, start, end))


def daily_funnel_trend(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Distinct sessions and events per day and funnel stage."""
    return SE.daily_funnel_trend(events_in_range(spark, data_dir, start, end))


def top_session_paths(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END, k=20):
    """The most common ordered sets of funnel stages that sessions reach."""
    return SE.top_session_paths(events_in_range(spark, data_dir, start, end), k)


def item_list_ctr(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """List impressions, clicks, product views and click-through rate per product."""
    return SE.item_list_ctr(events_in_range(spark, data_dir, start, end))


def search_term_report(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Site-search terms with their sessions and the sessions that bought afterwards."""
    return SE.search_term_report(events_in_range(spark, data_dir, start, end))


def search_term_products(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Products viewed and bought after each site search."""
    return SH.search_term_products(events_in_range(spark, data_dir, start, end))


def cart_abandonment(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Sessions with a basket add but no purchase, per device class."""
    return SE.cart_abandonment(events_in_range(spark, data_dir, start, end))


def time_to_purchase(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Time from each buying session's first event to its first purchase."""
    return SE.time_to_purchase(events_in_range(spark, data_dir, start, end))


def new_vs_returning(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Active browsers per day split into new and returning."""
    return SE.new_vs_returning(events_in_range(spark, data_dir, start, end))


def acquisition_cohorts(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Weekly retention of browsers by the Monday of their first visit."""
    return SE.acquisition_cohorts(events_in_range(spark, data_dir, start, end))


def ordered_funnel(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Sessions passing product view, basket add, checkout and purchase in order."""
    return SE.ordered_funnel(events_in_range(spark, data_dir, start, end))


# Orders and promotions ------------------------------------------------------


# Browsers ------------------------------------------------------------------


def repaired_funnel_actions(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Funnel rows with lost session ids and product ids restored."""
    return RP.repaired_funnel_actions(events_in_range(spark, data_dir, start, end), products(spark, data_dir))


# Estimates -----------------------------------------------------------------


def approx_daily_browsers(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Distinct active browsers per day, estimated with HyperLogLog++."""
    return AP.approx_daily_browsers(events_in_range(spark, data_dir, start, end))


def rolling_reach(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END, spans=(1, 7, 28), target=None):
    """Distinct browsers per discovery method and stage over spans of days, from stored daily sketches."""
    target = target or table_location(spark, "daily_reach")
    replace_parts(RE.daily_reach(attribute_actions(spark, data_dir, start, end)), target)
    return RE.rolling_reach(read_table(spark, target), spans)


def approx_session_duration_quantiles(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Median, 90th and 99th percentile session duration per device class."""
    return AP.approx_session_duration_quantiles(events_in_range(spark, data_dir, start, end))


def approx_top_items(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Products holding at least 1% of all product-view items, with their counts."""
    return AP.approx_top_items(events_in_range(spark, data_dir, start, end))


# Stored journey variants ------------------------------------------------------


def journey_with_intraday(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END, target=None):
    """Journey table over the daily export completed by the intraday export; stored and read back."""
    target = target or table_location(spark, "journey_with_intraday")
    merged = restrict_shard_dates(merge_intraday_events(spark, data_dir), start, end)
    rows = J.order_journey(J.journey_rows(merged, DEFAULT_RULES))
    replace_table(rows, target, {"start": start, "end": end, "intraday": True})
    return read_table(spark, target)


def incremental_journey_refresh(spark, data_dir, end=DEFAULT_END, target=None):
    """Process the daily shards not yet in the stored journey table, up to `end`."""
    events_path = table_path(data_dir, "web_events")
    tag = hashlib.sha1(os.path.abspath(events_path).encode()).hexdigest()[:12]
    target = target or table_location(spark, f"journey_incremental_{tag}")
    return refresh_journey(spark, events_path, target, end)


# Streaming -------------------------------------------------------------------


def _stream_places(spark, data_dir, name):
    """Source, output and checkpoint of a stream over `data_dir`.

    With a configured spark.checkpoint.dir the output is a warehouse table that
    outlives the application; without one the checkpoint belongs to this
    application, so the output is kept beside it and a new run starts afresh.
    """
    events_path = table_path(data_dir, "web_events")
    tag = hashlib.sha1(os.path.abspath(events_path).encode()).hexdigest()[:12]
    checkpoint = f"{stream_checkpoint_root(spark)}/{name}_{tag}"
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    output = table_location(spark, f"{name}_{tag}") if configured else f"{checkpoint}/output"
    return events_path, output, checkpoint


def streaming_hourly_funnel(spark, data_dir):
    """Funnel-stage events per hour from the event stream (replayed to the end)."""
    events_path, out, ckpt = _stream_places(spark, data_dir, "hourly_funnel")
    return ST.hourly_funnel(spark, events_path, out, ckpt)


def streaming_event_dedup(spark, data_dir):
    """The event stream without exact repeat rows (replayed to the end)."""
    events_path, out, ckpt = _stream_places(spark, data_dir, "dedup_events")
    return ST.dedup_events(spark, events_path, out, ckpt)


def streaming_session_rollup(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Session summaries upserted from the event stream (replayed to the end)."""
    events_path, out, ckpt = _stream_places(spark, data_dir, f"session_rollup_{start}_{end}")
    return ST.session_rollup(spark, events_path, out, ckpt, start, end)


def streaming_journey_attribution(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """The journey table kept current from the event stream (replayed to the end)."""
    events_path, out, ckpt = _stream_places(spark, data_dir, f"journey_stream_{start}_{end}")
    return ST.journey_stream(spark, events_path, out, ckpt, start, end)


# Models and graphs -------------------------------------------------------------


def observed_stage_transitions(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """Funnel-stage transitions that browsers made within sessions."""
    return GR.observed_stage_transitions(events_in_range(spark, data_dir, start, end))


def page_flow_rank(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END):
    """PageRank of site pages over observed page-to-page navigation."""
    return GR.page_flow_rank(events_in_range(spark, data_dir, start, end))


def co_viewed_items(spark, data_dir, start=DEFAULT_START, end=DEFAULT_END, k=10):
    """For each product, the products most often viewed in the same session."""
    return GR.co_viewed_items(events_in_range(spark, data_dir, start, end), k)

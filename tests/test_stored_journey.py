"""Reports read the stored journey; observed transitions on a small made-up session."""

import os

import pytest
from pyspark.sql import functions as F

from clickpath.operators.graph import observed_stage_transitions
from clickpath.plans import queries as Q
from clickpath.sources.events import read_event_shards

from tests.builders import event, events_df


def test_reports_read_the_stored_journey_until_shards_change(spark, small_dir, scratch_dir):
    events = read_event_shards(spark, os.path.join(small_dir, "web_events.parquet"))
    first, second = (events.where(f"table_suffix like '202012{day}%'") for day in (0, 1))
    export = os.path.join(scratch_dir, "web_events.parquet")
    first.write.parquet(export)
    stored = Q.stored_journey(spark, scratch_dir)
    assert stored.inputFiles() and Q.stored_journey(spark, scratch_dir).inputFiles() == stored.inputFiles()
    report = Q.funnel_summary(spark, scratch_dir)
    assert set(report.inputFiles()) == set(stored.inputFiles())
    second.write.mode("append").parquet(export)
    renewed = Q.stored_journey(spark, scratch_dir)
    assert not set(renewed.inputFiles()) & set(stored.inputFiles())
    assert renewed.count() == Q.journey(spark, scratch_dir).count() > stored.count()


def test_reports_follow_corrected_values_under_the_same_times(spark, small_dir, scratch_dir):
    events = read_event_shards(spark, os.path.join(small_dir, "web_events.parquet")).where("table_suffix like '202012%'")
    export = os.path.join(scratch_dir, "web_events.parquet")
    events.write.parquet(export)
    before = Q.stored_journey(spark, scratch_dir).agg(F.sum("revenue")).first()[0]
    revenue = F.col("ecommerce.purchase_revenue")
    events.withColumn("ecommerce", F.col("ecommerce").withField("purchase_revenue", revenue * 2)).write.mode("overwrite").parquet(export)
    assert Q.stored_journey(spark, scratch_dir).agg(F.sum("revenue")).first()[0] == pytest.approx(2 * before)


def test_transitions_count_simultaneous_events(spark):
    rows = [event("u", 1, at, name) for at, name in [(1, "view_item"), (1, "view_item"), (2, "page_view"), (3, "add_to_cart"), (3, "view_item"), (4, "purchase")]]
    rows += [event(None, 1, 1, "view_item"), event(None, 1, 2, "add_to_cart"), event("u", None, 5, "purchase"), event("v", 1, 5, "purchase")]
    found = {(r.from_stage, r.to_stage): (r.transitions, r.sessions) for r in observed_stage_transitions(events_df(spark, rows)).collect()}
    assert found == {
        ("pdpView", "atb"): (3, 2), ("pdpView", "pdpView"): (2, 1), ("atb", "purchase"): (1, 1), ("pdpView", "purchase"): (1, 1),
    }

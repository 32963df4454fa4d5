"""Laws the journey, Sankey and report tables must keep, and the shape of their plans."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from clickpath.operators.journey import MARKERS, journey_rows, sankey_rollup
from clickpath.plans import queries as Q
from clickpath.sources.events import read_event_shards, restrict_shard_dates


@pytest.fixture(scope="module")
def events(spark, small_dir):
    return restrict_shard_dates(read_event_shards(spark, os.path.join(small_dir, "web_events.parquet")),
                                "20201101", "20210131")


def test_sankey_units_equal_journey_rows(events):
    journey = journey_rows(events, labels="sankey")
    assert sankey_rollup(journey).agg(F.sum("action_units")).first()[0] == journey.count()


def test_one_marker_per_row(events):
    journey = journey_rows(events)
    set_markers = sum(F.col(m).isNotNull().cast("int") for m in MARKERS)
    assert journey.where(set_markers != 1).count() == 0
    assert journey.where(F.col("disco_action").isNull() | (F.col("disco_action") == "")).count() == 0


def test_label_sets_agree(events):
    a = journey_rows(events, labels="journey").groupBy("disco_action").count().collect()
    b = journey_rows(events, labels="sankey").groupBy("disco_action").count().collect()
    mapping = {"landPLP": "Landed on PLP", "landPDP": "Landed on PDP", "clicked_promotion": "Clicked promotion",
               "search": "Search", "navigation": "Navigation"}
    assert sorted((mapping[r.disco_action], r["count"]) for r in a) == sorted((r.disco_action, r["count"]) for r in b)


def test_repartitioned_input_changes_nothing(events):
    base = sorted(map(tuple, journey_rows(events).collect()), key=str)
    shuffled = sorted(map(tuple, journey_rows(events.repartition(5)).collect()), key=str)
    assert base == shuffled


def test_all_labels_and_stages_occur(events):
    rows = journey_rows(events).select("disco_action", "funnel_action").distinct().collect()
    assert {r.disco_action for r in rows} == {"landPLP", "landPDP", "clicked_promotion", "search", "navigation"}
    assert len({r.funnel_action for r in rows}) == 6


def test_linear_credit_laws(spark, small_dir):
    out = Q.linear_attribution(spark, small_dir).agg(F.sum("purchases"), F.sum("revenue")).first()
    ev = Q.events_in_range(spark, small_dir)
    purchases = ev.where((F.col("event_name") == "purchase") & Q.EV.session_id().isNotNull())
    want = purchases.agg(F.count(F.lit(1)), F.sum(F.coalesce("ecommerce.purchase_revenue", F.lit(0.0)))).first()
    assert out[0] == pytest.approx(want[0])
    assert out[1] == pytest.approx(want[1])


def test_ordered_funnel_never_grows(spark, small_dir):
    counts = [r.sessions for r in Q.ordered_funnel(spark, small_dir).orderBy("step").collect()]
    assert counts == sorted(counts, reverse=True)


def _plan(df):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_scan_prunes_and_pushes(spark, small_dir):
    plan = _plan(Q.purchase_metrics(spark, small_dir))
    assert "EqualTo(event_name,purchase)" in plan
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "string_value" not in read_schema and "device" not in read_schema


def test_no_python_udf_or_cartesian(spark, small_dir):
    plan = _plan(Q.journey(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan

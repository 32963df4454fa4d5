"""Incremental refresh and streaming jobs: restart safety and equality with batch results."""

import os

import pytest

from clickpath.operators.journey import journey_rows
from clickpath.plans import refresh
from clickpath.plans.refresh import processed_shards, refresh_journey
from clickpath.sources.events import read_event_shards
from clickpath.sources.tables import read_table
from clickpath.streaming import jobs as ST
from pyspark.sql import functions as F

from tests.builders import event, events_df


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_refresh_in_steps_equals_full_rebuild(spark, small_dir, scratch_dir):
    path = os.path.join(small_dir, "web_events.parquet")
    target = os.path.join(scratch_dir, "journey")
    refresh_journey(spark, path, target, end="20201115")
    first = processed_shards(spark, target)
    assert first and max(first) <= "20201115"
    refresh_journey(spark, path, target, end="20210131")
    again = refresh_journey(spark, path, target, end="20210131")
    events = read_event_shards(spark, path).where(F.col("table_suffix") <= "20210131")
    assert _rows(again) == _rows(journey_rows(events))
    assert processed_shards(spark, target)[-1] <= "20210131"
    assert set(first) <= set(processed_shards(spark, target))


def test_refresh_rejects_other_source(spark, small_dir, scratch_dir):
    target = os.path.join(scratch_dir, "journey")
    refresh_journey(spark, os.path.join(small_dir, "web_events.parquet"), target, end="20201105")
    other = os.path.join(small_dir, "intraday_events.parquet")
    try:
        refresh_journey(spark, other, target, end="20210131")
    except ValueError:
        pass
    else:
        raise AssertionError("a table tracking one export must not mix in another")
    assert read_table(spark, target).count() > 0


def test_streams_resume_without_doubling(spark, small_dir, scratch_dir):
    path = os.path.join(small_dir, "web_events.parquet")
    out, ck = os.path.join(scratch_dir, "hourly"), os.path.join(scratch_dir, "ck-hourly")
    once = _rows(ST.hourly_funnel(spark, path, out, ck))
    twice = _rows(ST.hourly_funnel(spark, path, out, ck))
    assert once == twice
    batch = ST._hourly(ST.hourly_stage_counts(read_event_shards(spark, path)))
    assert once == _rows(batch.select("window_start", "stage", "events"))

    target, ck2 = os.path.join(scratch_dir, "sessions"), os.path.join(scratch_dir, "ck-sessions")
    a = _rows(ST.session_rollup(spark, path, target, ck2, "20201101", "20210131"))
    b = _rows(ST.session_rollup(spark, path, target, ck2, "20201101", "20210131"))
    assert a == b and len(a) > 0


def test_merge_of_session_parts_is_exact(spark, small_dir):
    events = read_event_shards(spark, os.path.join(small_dir, "web_events.parquet"))
    left = ST.session_parts(events.where(F.col("table_suffix") < "20201201"))
    right = ST.session_parts(events.where(F.col("table_suffix") >= "20201201"))
    merged = ST.present_sessions(ST.merge_session_parts(left, right))
    whole = ST.present_sessions(ST.session_parts(events))
    assert _rows(merged) == _rows(whole)


def test_refresh_follows_late_and_shared_sessions_by_touched_parts_only(spark, small_dir, scratch_dir):
    events = read_event_shards(spark, os.path.join(small_dir, "web_events.parquet"))
    days = ["20201101", "20201102", "20201103", "20201120"]
    made_up = [
        event("late", 1606000000, 0, "view_search_results", suffix="20201103"),  # an action in a far later session
        event("late", 1606000000, 0, "view_item", items=["A"], suffix="20201103"),
        event("late", 1604190000, -9, "view_search_results", suffix="20201120"),  # arrives late and shifts its number
        event("peer", 1606000000, 5, "select_promotion", suffix="20201103"),
        event("peer", 1606000000, 5, "view_item", items=["B"], suffix="20201103"),
        event("peer", None, -1, "view_search_results", suffix="20201120"),
        event(None, 1604190000, 3, "view_search_results", suffix="20201102"),
        event(None, 1604190000, 3, "purchase", items=["A"], revenue=4.0, quantity=1, suffix="20201120"),
    ]
    shown = events.where(F.col("table_suffix").isin(days)).unionByName(events_df(spark, made_up))
    path, target = os.path.join(scratch_dir, "web_events.parquet"), os.path.join(scratch_dir, "journey")
    shown.write.partitionBy("table_suffix").parquet(path)
    files = set()
    for day in days:
        stored = refresh_journey(spark, path, target, end=day)
        whole = journey_rows(read_event_shards(spark, path).where(F.col("table_suffix") <= day))
        assert _rows(stored) == _rows(whole), day
        kept, files = files & set(stored.inputFiles()), set(stored.inputFiles())
        assert kept or day == days[0], "parts without touched sessions keep their files"


def test_a_stopped_refresh_leaves_the_previous_table(spark, small_dir, scratch_dir, monkeypatch):
    path, target = os.path.join(small_dir, "web_events.parquet"), os.path.join(scratch_dir, "journey")
    before = _rows(refresh_journey(spark, path, target, end="20201103"))
    monkeypatch.setattr(refresh, "journey_of_core", lambda *_: 1 / 0)  # stops after the state was written
    with pytest.raises(ZeroDivisionError):
        refresh_journey(spark, path, target, end="20201106")
    assert _rows(read_table(spark, target)) == before
    monkeypatch.undo()
    again = refresh_journey(spark, path, target, end="20201106")
    assert _rows(again) == _rows(journey_rows(read_event_shards(spark, path).where("table_suffix <= '20201106'")))

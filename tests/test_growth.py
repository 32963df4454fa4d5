"""Work that must grow no faster than the export: what is shuffled, read again or written again."""

import os

from pyspark.sql import functions as F

from clickpath.operators import journey as J
from clickpath.operators.attribution import credited_instants, number_discoveries
from clickpath.operators.sessions import session_summary
from clickpath.plans.refresh import refresh_journey
from clickpath.sources import events as EV
from clickpath.sources.tables import read_table
from clickpath.streaming import jobs
from tests.builders import event, events_df, golden_events

RANGE = ("20201031", "20210131")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_replay_merges_all_new_files_at_once(spark, scratch_dir):
    made_up, days = golden_events(), os.path.join(scratch_dir, "web_events")
    later = [*made_up[:5], event("u1", 100, 9, "view_item", items=["Z"])]  # five repeats and a new row
    for rows in (made_up[:9], made_up[9:]):
        events_df(spark, rows).coalesce(1).write.mode("append").parquet(days)
    place = {n: (f"{scratch_dir}/{n}", f"{scratch_dir}/{n}-progress") for n in ("rows", "sessions", "journey")}
    for runs in (1, 2):
        unique = jobs.dedup_events(spark, days, *place["rows"])
        sessions = jobs.session_rollup(spark, days, *place["sessions"], *RANGE)
        journey = jobs.journey_stream(spark, days, *place["journey"], *RANGE)
        events = EV.read_event_shards(spark, days)
        assert _rows(unique) == _rows(events.dropDuplicates())
        assert _rows(sessions) == _rows(session_summary(events))
        assert _rows(journey) == _rows(J.journey_rows(events))
        for name in ("sessions", "journey"):
            assert spark.read.parquet(f"{place[name][0]}/_commits").count() == runs
        if runs == 1:
            events_df(spark, later).coalesce(1).write.mode("append").parquet(days)


def test_repeats_are_found_by_hash_and_confirmed_on_whole_rows(spark, monkeypatch):
    # NULLs do not change the hash, so the first two rows share one and differ all the same.
    alike = [event("u1", 1, 0, "view_item") | {"event_bundle_sequence_id": a, "event_server_timestamp_offset": b}
             for a, b in ((7, None), (None, 7))]
    events = events_df(spark, [*alike, alike[0], *golden_events()])
    expected = _rows(events.dropDuplicates())
    found = EV.dedupe_events(events)
    assert _rows(found) == expected and len(expected) == len(golden_events()) + 1
    assert "Join LeftAnti" in _plan(found), "rows without a repeat pass by the shuffle"
    assert _rows(EV.dedupe_events(events, events_df(spark, alike[1:]))) == [r for r in expected if r != tuple(events_df(spark, alike[1:]).first())]
    monkeypatch.setattr(EV, "MOST_REPEATED", 0)
    assert _rows(EV.dedupe_events(events)) == expected


def test_journey_unfolds_items_after_all_joins(spark):
    core = J.event_core(events_df(spark, golden_events()))
    plan = _plan(J.journey_of_core(core, number_discoveries(J.core_discovery(core))))
    assert plan.index("Generate explode") < plan.index("Join ")


def _executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scanned_rows_stay_where_they_are(spark):
    actions = J.core_discovery(J.event_core(events_df(spark, golden_events())))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables that are too large to broadcast
    try:
        assert "SortMergeJoin" not in _executed(number_discoveries(actions))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_an_instant_has_one_row_with_all_its_rules(spark):
    core = J.event_core(events_df(spark, golden_events()))
    funnel, numbered = J.core_funnel_events(core), number_discoveries(J.core_discovery(core))
    instants = credited_instants(funnel, numbered)
    assert instants.count() == funnel.select("session_id", "ts").distinct().count()
    assert instants.where("size(rules) = 0").count() == 0


def test_journey_is_ordered_without_another_shuffle(spark):
    plan = _executed(J.order_journey(J.journey_rows(events_df(spark, golden_events()))))
    assert "Exchange" not in plan[: plan.index("Window")]


def test_a_larger_journey_is_cut_into_more_ranges(spark, monkeypatch):
    events = events_df(spark, golden_events())
    expected = _rows(J.journey_rows(events))
    monkeypatch.setattr(J, "EVENTS_PER_RANGE", 5)
    journey = J.journey_rows(events)
    assert _rows(journey) == expected
    assert journey.select(F.spark_partition_id()).distinct().count() > 2, "each range is sorted in memory, so it has to stay small"


def test_refresh_keeps_acting_events_and_one_row_per_session(spark, scratch_dir):
    made_up, days = [*golden_events(), *[event("u1", 100, 50 + i, "page_view") for i in range(20)]], f"{scratch_dir}/web_events"
    events_df(spark, made_up).write.parquet(days)
    stored = refresh_journey(spark, days, f"{scratch_dir}/journey", "20210131")
    events = EV.read_event_shards(spark, days)
    assert _rows(stored) == _rows(J.journey_rows(events))
    idle = read_table(spark, f"{scratch_dir}/journey/state").where("rule is null and stage is null")
    assert idle.count() == idle.select("session_id").distinct().count() > 0

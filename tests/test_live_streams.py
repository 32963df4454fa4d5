"""Running jobs: every window and session is stored once, when it is closed, also across restarts."""

import os

from clickpath.operators.sessions import session_summary
from clickpath.sources.events import read_event_shards
from clickpath.streaming import jobs, live
from pyspark.sql import functions as F

DAYS = [f"202011{d:02d}" for d in range(1, 15)]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_windows_and_sessions_come_out_once_when_closed(spark, small_dir, scratch_dir):
    events = read_event_shards(spark, os.path.join(small_dir, "web_events.parquet")).where(F.col("event_date").isin(DAYS)).cache()
    export, hours, sessions = (os.path.join(scratch_dir, n) for n in ("export", "hours", "sessions"))
    place = {"hours": (f"{hours}/out", f"{hours}/ck"), "sessions": (f"{sessions}/out", f"{sessions}/ck")}
    counts = []
    for days in (DAYS[:7], DAYS[7:]):  # the jobs are stopped and started again in between
        for day in days:
            events.where(F.col("event_date") == day).coalesce(1).write.mode("append").parquet(export)
            queries = [
                jobs.hourly_funnel(spark, export, *place["hours"], trigger_once=False),
                jobs.session_rollup(spark, export, *place["sessions"], "20201101", "20210131", trigger_once=False),
            ] if day == days[0] else queries
            for query in queries:
                query.processAllAvailable()
        assert [live.late_events(q) for q in queries] == [0, 0]
        for query in queries:
            query.stop()
        counts.append(spark.read.parquet(f"{hours}/out/closed").count())
    assert 0 < counts[0] < counts[1]

    end = events.agg(F.max("event_timestamp")).first()[0] - 4 * 86_400_000_000
    closed = F.col("window_start") + F.expr("interval 1 hour") <= F.timestamp_micros(F.lit(end))
    whole = jobs._hourly(jobs.hourly_stage_counts(events)).where(closed)
    assert _rows(spark.read.parquet(f"{hours}/out/closed")) == _rows(whole)

    found = {r[:2]: r for r in map(tuple, live.closed_sessions(spark, f"{sessions}/out").collect())}
    expected = {r[:2]: r for r in map(tuple, session_summary(events).where(F.col("ended") < F.timestamp_micros(F.lit(end - 1_800_000_000))).collect())}
    assert len(expected) > 10 and all(found[k] == r for k, r in expected.items())

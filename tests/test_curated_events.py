"""The curated event table: every row is kept, quarantined or a repeat; single days are replaced."""

import os

from clickpath.plans import queries as Q
from clickpath.sources.tables import read_table

from tests.builders import event, events_df, param


def export(spark, folder, daily, intraday=()):
    events_df(spark, daily).write.parquet(os.path.join(folder, "web_events.parquet"))
    events_df(spark, list(intraday)).write.parquet(os.path.join(folder, "intraday_events.parquet"))


def curate(spark, folder, **more):
    places = {"clean_target": os.path.join(folder, "clean"), "quarantine_target": os.path.join(folder, "aside")}
    clean = Q.curated_events(spark, folder, **places, **more)
    return sorted((r.event_date, r.event_name, r.transaction_id or "") for r in clean.collect()), sorted(
        (r.reason, r.event_name or "") for r in read_table(spark, places["quarantine_target"]).collect()
    )


def test_rows_are_clean_or_set_aside_or_repeats(spark, scratch_dir):
    daily = [
        event("u", 1, 1, "page_view"), event("u", 1, 1, "page_view"), event("u", 1, 2, ""), event("u", 1, 2, ""),
        event("u", 1, 3, "page_view", suffix="x"), event("u", 1, 4, "page_view", extra_params=[param("ga_session_id", int_value=2)]),
        event("u", 1, 10, "purchase", transaction_id="T"), event("v", 1, 10, "purchase", transaction_id="T"),
        event("u", 1, 90_000, "purchase", transaction_id="T"), event("u", 1, 90_000, "purchase", transaction_id="T"),
        event("u", 1, 11, "purchase", transaction_id="(not set)"), event("u", 1, 12, "purchase", transaction_id="(not set)"),
        event("u", 1, 13, "purchase"), event("u", 1, 14, "view_item", transaction_id="T"),
    ]
    intraday = [event("w", 1, 5, "scroll"), event("w", 1, 200_000, "scroll")]  # the first shard is in the daily export
    export(spark, scratch_dir, daily, intraday)
    clean, aside = curate(spark, scratch_dir)
    assert clean == sorted([
        ("20201101", "page_view", ""), ("20201101", "purchase", "T"), ("20201101", "purchase", "T"),
        ("20201101", "purchase", "(not set)"), ("20201101", "purchase", "(not set)"), ("20201101", "purchase", ""),
        ("20201101", "view_item", "T"), ("20201103", "scroll", ""),
    ])
    assert aside == sorted([
        ("no_event_name", ""), ("no_event_name", ""), ("bad_suffix", "page_view"), ("multi_session_id", "page_view"), ("resent_order", "purchase"),
    ])
    assert curate(spark, scratch_dir) == (clean, aside)


def test_single_days_are_read_and_replaced(spark, scratch_dir):
    first, second = (os.path.join(scratch_dir, n) for n in "ab")
    days = [event("u", 1, 1, "purchase", transaction_id="T"), event("u", 1, 90_000, "purchase", transaction_id="T"), event("u", 1, 90_001, "scroll")]
    export(spark, first, days)
    curate(spark, first)
    clean = os.path.join(first, "clean")
    assert [r.event_name for r in read_table(spark, clean, parts=["20201102"]).collect()] == ["scroll"]
    export(spark, second, [*days, event("u", 1, 90_002, "page_view"), event("u", 1, 3, "page_view")])
    Q.curated_events(spark, second, ["20201102"], clean, os.path.join(first, "aside"))
    names = sorted((r.event_date, r.event_name) for r in read_table(spark, clean).collect())
    assert names == [("20201101", "purchase"), ("20201102", "page_view"), ("20201102", "scroll")]
    assert read_table(spark, os.path.join(first, "aside")).count() == 1  # the order sent again on the second day

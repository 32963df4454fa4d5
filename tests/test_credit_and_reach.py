"""Shapley credit and time to buy on hand-solved sessions; reach from daily sketches against exact counts."""

import pytest

from clickpath.operators import actions as A
from clickpath.operators import credit
from clickpath.operators.reach import rolling_reach
from clickpath.plans import duckdb_sql as SQL
from clickpath.plans import queries as Q
from clickpath.sources.tables import read_table, table_location

from tests.builders import event, events_df
from tests.compare import duck


def test_shapley_credit_of_a_hand_solved_case(spark):
    """Ten sessions each: nobody 10 % bought, search 30 %, promotion 20 %, both 80 %."""
    rows, user = [], 0
    for methods, buyers in (((), 1), (("view_search_results",), 3), (("select_promotion",), 2), (("view_search_results", "select_promotion"), 8)):
        for n in range(10):
            user += 1
            rows += [event(f"u{user}", 1, 0, "page_view")] + [event(f"u{user}", 1, 5, m) for m in methods]
            if n < buyers:
                rows += [event(f"u{user}", 1, 9, "purchase"), event(f"u{user}", 1, 10, "session_start", title="google merchandise store")]
    events = events_df(spark, rows * 2)
    found = {r.disco_action: (r.sessions, r.conversions) for r in credit.shapley_attribution(events, A.discovery_rows(events)).collect()}
    both_search, both_promotion = ((0.3 - 0.1) + (0.8 - 0.2)) / 2, ((0.2 - 0.1) + (0.8 - 0.3)) / 2
    assert found == {
        "navigation": (10, pytest.approx(40 * 0.1)),
        "search": (20, pytest.approx(10 * (0.3 - 0.1) + 10 * both_search)),
        "clicked_promotion": (20, pytest.approx(10 * (0.2 - 0.1) + 10 * both_promotion)),
    }
    assert sum(c for _, c in found.values()) == pytest.approx(14)


def test_time_curve_with_ties_and_sessions_that_never_buy(spark):
    """Times 5 (two buy, one ends), 8 (ends), 10 (one buys): 1 - 2/5, then times 1 - 1/1."""
    spans = [("a", 5, True), ("b", 5, True), ("c", 5, False), ("d", 8, False), ("e", 10, True)]
    rows = [event(u, 1, 0, "page_view") for u, _, _ in spans]
    rows += [event(u, 1, t, "purchase" if buys else "scroll", micros=900_000) for u, t, buys in spans]
    rows += [event("a", 1, 99, "scroll")]
    events = events_df(spark, rows)
    found = [tuple(r)[1:] for r in credit.purchase_time_curve(events, A.discovery_rows(events)).orderBy("seconds").collect()]
    assert found == [(5, 5, 2, pytest.approx(0.6)), (10, 1, 1, pytest.approx(0.0))]


def test_reach_from_stored_sketches(spark, small_dir):
    exact = {r[:4]: r[4] for r in duck(small_dir).sql(SQL.ROLLING_REACH_SQL).fetchall()}
    found = {tuple(r)[:4]: r[4] for r in Q.rolling_reach(spark, small_dir).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= max(1, 0.02 * n) for k, n in exact.items())
    summaries = read_table(spark, table_location(spark, "daily_reach"))
    whole = rolling_reach(summaries, (92,)).where("end_day = (date '2021-01-30')")
    assert whole.agg({"browsers": "max"}).first()[0] > max(exact.values())


def test_sketches_of_many_browsers_stay_within_two_percent(spark):
    from clickpath.operators.reach import daily_reach

    rows = spark.range(300_000).selectExpr(
        "timestamp'2020-11-01' + make_interval(0, 0, 0, int(id % 3)) as hit_time", "cast(id % 200000 as string) as user_pseudo_id",
        "'search' as disco_action", "'2.click' as funnel_action",
    )
    found = {(r.end_day.day, r.span_days): r.browsers for r in rolling_reach(daily_reach(rows), (1, 7)).collect()}
    assert found[3, 7] == pytest.approx(200_000, rel=0.02) and found[1, 1] == pytest.approx(100_000, rel=0.02)

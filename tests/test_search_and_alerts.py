"""Products after searches, and alerts on missing events, on small made-up days."""

from datetime import date, timedelta

from clickpath.operators.alerts import ALL_KINDS, collection_alerts
from clickpath.operators.search import search_term_products

from tests.builders import event, events_df, param


def search(user, session, seconds, term):
    return event(user, session, seconds, "view_search_results", extra_params=[param("search_term", string_value=term)])


def test_views_belong_to_the_latest_searches(spark):
    rows = [
        event("u", 1, 0, "view_item", items=["before"]),
        search("u", 1, 1, "Mug"), search("u", 1, 1, " cap "), search("u", 1, 1, None),
        event("u", 1, 1, "view_item", items=["A", None]), event("u", 1, 1, "view_item", items=["A"]),
        search("u", 1, 5, "pen"), event("u", 1, 6, "view_item", items=["B"]),
        event("u", 1, 7, "purchase", items=["A"]),
        search(None, 1, 1, "MUG"), event(None, 1, 2, "view_item", items=["A"]), event(None, 1, 1, "purchase", items=["A"]),
        search("v", None, 1, "mug"), event("v", None, 2, "view_item", items=["A"]), event("w", 1, 2, "view_item", items=["A"]),
    ]
    found = search_term_products(events_df(spark, rows * 2))
    assert sorted(map(tuple, found.collect())) == [("cap", "A", 1, 1), ("mug", "A", 2, 1), ("pen", "B", 1, 0)]


def test_removed_and_halved_days_are_flagged_and_weekends_are_not(spark):
    first = date(2020, 11, 2)
    counts = []
    for n in range(70):
        day = first + timedelta(n)
        usual = 100 if day.weekday() < 5 else 30
        purchases = {21: 0}.get(n, usual // 4)
        views = {30: usual // 2, 42: 0}.get(n, usual + n % 7)
        counts += [(day, "view_item", views), (day, "purchase", 0 if n == 42 else purchases), (day, "rare", n % 3 == 0 and n != 42)]
    rows = spark.createDataFrame([(d.strftime("%Y%m%d"), name) for d, name, n in counts for _ in range(int(n))], "event_date string, event_name string")
    found = {(r.day, r.event_name): r.alert for r in collection_alerts(rows).collect()}
    hole, half, silent = (first + timedelta(n) for n in (42, 30, 21))
    assert found == {
        (hole, "view_item"): "missing", (hole, "purchase"): "missing", (hole, ALL_KINDS): "missing",
        (half, "view_item"): "dropped", (half, ALL_KINDS): "dropped", (silent, "purchase"): "missing",
    }

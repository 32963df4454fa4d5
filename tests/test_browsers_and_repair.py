"""Journeys of orders, browser profiles and repaired funnel rows on small made-up events."""
from clickpath.operators.repair import case_folded, repaired_funnel_actions
from clickpath.sources.schema import PRODUCTS

from tests.builders import event, events_df, item

MINUTE = 60


def catalog(spark, *rows):
    """Products as (id, name, category, active)."""
    return spark.createDataFrame([(i, n, None, c, None, None, 1.0, "USD", a, None) for i, n, c, a in rows], PRODUCTS)


def test_lost_ids_come_from_the_nearest_event_and_the_only_product(spark):
    goods = catalog(spark, ("Ab", "mug", None, True), ("x", "cap", None, True), ("X", "cap", None, True), ("Straße", "map", None, True))

    def named(name, item_id=None):
        return {**item(item_id), "item_name": name}

    rows = [
        event("u", 1, 0, "scroll"), event("u", 2, 20 * MINUTE, "scroll"), event("u", 3, 20 * MINUTE, "scroll"),
        event("u", None, 10 * MINUTE, "view_item", items=["Ab"]),  # as far from both: the earlier one
        event("u", None, 11 * MINUTE, "view_item", items=["aB"]),  # two ids at one instant: the greatest
        event("u", None, 50 * MINUTE, "view_item", items=[named("mug")]), event("u", None, 50 * MINUTE, "view_item", items=[named("cap", "(not set)")]),
        event("u", None, 51 * MINUTE, "view_item", items=["STRASSE"]),  # too late
        event(None, None, 1, "view_item", items=["x"]), event("u", 9, 500 * MINUTE, "view_item", items=["none", None]),
    ]
    found = repaired_funnel_actions(events_df(spark, rows), goods).drop("hit_time", "funnel_action").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("u", 1, "Ab", True, False), ("u", 3, "Ab", True, True), ("u", 3, "Ab", True, True), ("u", 3, "(not set)", True, False),
        ("u", None, "Straße", False, True), (None, None, "x", False, False), ("u", 9, "none", False, False), ("u", 9, None, False, False),
    ], key=str)


def test_case_folding_agrees_with_python(spark):
    words = ["Straße", "STRASSE", "STRAẞE", "ΟΔΟΣ", "οδος", "οδοσ", "ı", "I", "i", "ﬁ", "FI", "K", "k"]
    rows = spark.createDataFrame([(w,) for w in words], "w string").select("w", case_folded("w").alias("f")).collect()
    assert all((a.f == b.f) == (a.w.casefold() == b.w.casefold()) for a in rows for b in rows)

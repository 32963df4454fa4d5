"""Hand-derived expected rows for the journey and Sankey tables."""

from collections import Counter

import pytest

from clickpath.operators.journey import journey_rows, sankey_rows
from clickpath.sources.events import restrict_shard_dates
from tests.builders import events_df, golden_events

NAV = "navigation"

# (session, user, t, disco_action, funnel_action, sku, revenue, items)
EXPECTED_JOURNEY = [
    (100, "u1", 1, "landPLP", "1.impression", "A", 30.0, 1),
    (100, "u1", 1, "landPLP", "1.impression", "B", 30.0, 1),
    (100, "u1", 3, "landPLP", "3.pdpView", "A", 30.0, 1),
    (100, "u1", 3, "landPLP", "3.pdpView", "A", 30.0, 1),
    (100, "u1", 4, "clicked_promotion", "2.click", "A", 30.0, 1),
    (100, "u1", 5, "clicked_promotion", "5.atb", "A", 30.0, 1),
    (100, "u1", 6, "clicked_promotion", "6.purchase", "A", 30.0, 1),
    (100, "u1", 6, "clicked_promotion", "6.purchase", "B", 30.0, 1),
    (200, "u2", 1, NAV, "3.pdpView", "C", None, None),
    (200, "u2", 3, NAV, "4.atw", "C", None, None),
    (200, "u2", 5, NAV, "6.purchase", None, None, None),
    (300, "u3", 1, "landPDP", "3.pdpView", "D", 12.0, 0),
    (300, "u3", 1, "search", "3.pdpView", "D", 12.0, 0),
    (300, "u3", 2, "search", "5.atb", "D", 12.0, 0),
    (300, "u3", 3, "search", "6.purchase", "D", 12.0, 0),
    (400, "u4", 1, "search", "1.impression", "E", None, None),
    (400, "u4", 1, "clicked_promotion", "1.impression", "E", None, None),
    (400, "u5", 3, "search", "3.pdpView", "F", None, None),
    (400, "u5", 3, "clicked_promotion", "3.pdpView", "F", None, None),
]

DIMENSIONS = {
    100: ("desktop", "California", "San Jose", "googleorganic", "spring"),
    200: ("mobile", "England", "London", None, "spring"),
    300: ("tablet", "Bavaria", "Munich", "newsletteremail", "winter"),
    400: ("mobile", "Texas", "Toronto", "googlecpc", "winter"),
}

# (session, sku, from_variable, to_variable, action_units, units_sold, revenue)
EXPECTED_SANKEY = [
    (100, "A", "Landed on PLP impression", None, 1, 1, 30.0),
    (100, "B", "Landed on PLP impression", None, 1, 1, 30.0),
    (100, "A", "Landed on PLP pdpView", "Landed on PLP atb", 2, 2, 60.0),
    (100, "A", "Clicked promotion click", None, 1, 1, 30.0),
    (100, "A", "Clicked promotion atb", "Clicked promotion purchase", 1, 1, 30.0),
    (100, "A", "Clicked promotion purchase", None, 1, 1, 30.0),
    (100, "B", "Clicked promotion purchase", None, 1, 1, 30.0),
    (200, "C", "Navigation pdpView", "Navigation atb", 1, None, None),
    (200, "C", "Navigation atw", None, 1, None, None),
    (200, None, "Navigation purchase", None, 1, None, None),
    (300, "D", "Landed on PDP pdpView", "Landed on PDP atb", 1, 0, 12.0),
    (300, "D", "Search pdpView", "Search atb", 1, 0, 12.0),
    (300, "D", "Search atb", "Search purchase", 1, 0, 12.0),
    (300, "D", "Search purchase", None, 1, 0, 12.0),
    (400, "E", "Search impression", None, 1, None, None),
    (400, "E", "Clicked promotion impression", None, 1, None, None),
    (400, "F", "Search pdpView", "Search atb", 1, None, None),
    (400, "F", "Clicked promotion pdpView", "Clicked promotion atb", 1, None, None),
]

MARKERS = ["impressions", "clicks", "pdpViews", "atw", "atb", "purchase"]
STAGES = ["1.impression", "2.click", "3.pdpView", "4.atw", "5.atb", "6.purchase"]


@pytest.fixture(scope="module")
def golden(spark):
    return restrict_shard_dates(events_df(spark, golden_events()), "20201101", "20210131")


def test_journey_rows_match(golden):
    from tests.builders import BASE

    rows = journey_rows(golden).collect()
    got = Counter()
    for r in rows:
        t = int(r.hit_time.timestamp() - BASE / 1_000_000)
        got[(r.session_id, r.user_pseudo_id, t, r.disco_action, r.funnel_action, r.sku, r.revenue, r.items)] += 1
        assert (r.category, r.region, r.city, r.source_medium, r.campaign_name) == DIMENSIONS[r.session_id]
        markers = [getattr(r, m) for m in MARKERS]
        assert markers == [r.session_id if s == r.funnel_action else None for s in STAGES]
    assert got == Counter(EXPECTED_JOURNEY)


def test_journey_schema(golden):
    cols = [(f.name, f.dataType.simpleString()) for f in journey_rows(golden).schema.fields]
    assert cols == [
        ("session_id", "bigint"), ("user_pseudo_id", "string"), ("hit_time", "timestamp"),
        ("category", "string"), ("region", "string"), ("city", "string"),
        ("source_medium", "string"), ("campaign_name", "string"), ("disco_action", "string"),
        ("funnel_action", "string"), ("impressions", "bigint"), ("clicks", "bigint"),
        ("pdpViews", "bigint"), ("atw", "bigint"), ("atb", "bigint"), ("purchase", "bigint"),
        ("sku", "string"), ("revenue", "double"), ("items", "bigint"),
    ]


def test_sankey_rows_match(golden):
    rows = sankey_rows(golden).collect()
    dims_to_session = {v: k for k, v in DIMENSIONS.items()}
    got = Counter()
    for r in rows:
        session = dims_to_session[(r.category, r.region, r.city, r.source_medium, r.campaign_name)]
        assert r.from_variable.startswith(r.disco_action + " ")
        got[(session, r.sku, r.from_variable, r.to_variable, r.action_units, r.units_sold, r.revenue)] += 1
    assert got == Counter(EXPECTED_SANKEY)
    assert sum(r.revenue or 0 for r in rows) == 288.0


def test_empty_input_keeps_schemas(spark):
    empty = events_df(spark, [])
    assert journey_rows(empty).count() == 0
    assert len(journey_rows(empty).columns) == 19
    assert len(sankey_rows(empty).columns) == 12

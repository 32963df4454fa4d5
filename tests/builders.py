"""Build small nested event rows for tests."""

from __future__ import annotations

from datetime import datetime, timezone

from clickpath.sources.schema import WEB_EVENTS

BASE = int(datetime(2020, 11, 1, tzinfo=timezone.utc).timestamp() * 1_000_000)

DIMS = {
    "u1": ("desktop", "California", "San Jose", "google", "organic", "spring"),
    "u2": ("mobile", "England", "London", "google", None, "spring"),
    "u3": ("tablet", "Bavaria", "Munich", "newsletter", "email", "winter"),
    "u4": ("desktop", "Texas", "Austin", "google", "cpc", "spring"),
    "u5": ("mobile", "Ontario", "Toronto", "bing", "organic", "winter"),
}


def param(key, string_value=None, int_value=None, double_value=None):
    return {"key": key, "value": {"string_value": string_value, "int_value": int_value,
                                  "double_value": double_value}}


def item(item_id, price=None, quantity=None, promotion_id=None, promotion_name=None):
    return {"item_id": item_id, "item_name": None, "item_category": None, "price": price,
            "quantity": quantity, "item_list_name": None, "item_list_index": None,
            "promotion_id": promotion_id, "promotion_name": promotion_name, "creative_name": None}


def event(user, session, seconds, name, items=(), revenue=None, quantity=None, title=None,
          location=None, suffix=None, extra_params=(), transaction_id=None, dims=None, micros=0,
          event_date=None):
    ts = BASE + seconds * 1_000_000 + micros
    day = datetime.fromtimestamp(ts / 1_000_000, tz=timezone.utc).strftime("%Y%m%d")
    params = []
    if session is not None:
        params.append(param("ga_session_id", int_value=session))
    if title is not None:
        params.append(param("page_title", string_value=title))
    if location is not None:
        params.append(param("page_location", string_value=location))
    params.extend(extra_params)
    category, region, city, source, medium, campaign = dims or DIMS.get(user, (None,) * 6)
    ecommerce = None
    if revenue is not None or quantity is not None or transaction_id is not None:
        ecommerce = {"transaction_id": transaction_id, "purchase_revenue": revenue, "tax_value": None,
                     "shipping_value": None, "total_item_quantity": quantity, "unique_items": None}
    return {
        "event_date": event_date or day,
        "event_timestamp": ts,
        "event_name": name,
        "event_params": params,
        "event_bundle_sequence_id": None,
        "event_server_timestamp_offset": None,
        "user_pseudo_id": user,
        "items": [i if isinstance(i, dict) or i is None else item(i) for i in items],
        "ecommerce": ecommerce,
        "device": {"category": category, "operating_system": None, "browser": None, "language": None},
        "geo": {"country": None, "region": region, "city": city},
        "traffic_source": {"source": source, "medium": medium, "name": campaign},
        "platform": "WEB",
        "stream_id": "1",
        "table_suffix": suffix or day,
    }


def events_df(spark, rows):
    return spark.createDataFrame(rows, WEB_EVENTS)


def golden_events():
    """The hand-made 26-event journey fixture (made up for the test)."""
    title_plp = "Apparel - Google Merchandise Store"
    rows = [
        event("u1", 100, 1, "session_start", title=title_plp, location="/Google+Redesign/Apparel"),
        event("u1", 100, 1, "view_item_list", items=["A", "B"]),
        event("u1", 100, 2, "view_search_results"),
        event("u1", 100, 3, "view_item", items=["A"]),
        event("u1", 100, 3, "view_item", items=["A"]),
        event("u1", 100, 4, "select_promotion"),
        event("u1", 100, 4, "select_item", items=["A"]),
        event("u1", 100, 5, "add_to_cart", items=["A"]),
        event("u1", 100, 6, "purchase", items=["A", "B"], revenue=30.0, quantity=5),
        event("u2", 200, 1, "session_start", location="/Google+Redesign/Mug"),
        event("u2", 200, 1, "view_item", items=["C"]),
        event("u2", 200, 2, "view_search_results"),
        event("u2", 200, 2, "view_item_list"),
        event("u2", 200, 3, "add_to_wishlist", items=["C"]),
        event("u2", None, 4, "view_item", items=["C"]),
        event("u2", 200, 5, "purchase", items=[item(None)], revenue=9.0, quantity=1),
        event("u3", 300, 1, "session_start", title="Cap", location="/Google+Redesign/Cap"),
        event("u3", 300, 1, "view_search_results"),
        event("u3", 300, 1, "view_item", items=["D"]),
        event("u3", 300, 2, "add_to_cart", items=["D"]),
        event("u3", 300, 3, "purchase", items=["D"], revenue=12.0),
        event("u4", 400, 1, "view_search_results"),
        event("u4", 400, 1, "view_promotion", items=["E"]),
        event("u5", 400, 2, "select_promotion"),
        event("u5", 400, 3, "view_item", items=["F"]),
        event("u1", 100, -1, "view_item", items=["A"]),
    ]
    return rows

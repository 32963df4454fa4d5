"""Parameter lookups, duplicate keys and raw-row validation on rows built here."""

import pytest

from clickpath.functions.params import session_id
from clickpath.operators.events import landing_pages
from tests.builders import event, events_df, param


def test_duplicate_session_id_fails(spark):
    rows = [event("u1", 1, 0, "page_view", extra_params=[param("ga_session_id", int_value=2)])]
    with pytest.raises(Exception):
        events_df(spark, rows).select(session_id()).collect()


def test_duplicate_of_unread_key_is_fine(spark):
    rows = [event("u1", 7, 0, "page_view", extra_params=[param("debug_mode", int_value=1),
                                                         param("debug_mode", int_value=1)])]
    assert events_df(spark, rows).select(session_id()).first()[0] == 7


def test_duplicate_title_fails_only_on_session_start(spark):
    extra = [param("page_title", string_value="Again")]
    ok = events_df(spark, [event("u1", 1, 0, "page_view", title="A", extra_params=extra)])
    assert landing_pages(ok).count() == 0
    bad = events_df(spark, [event("u1", 1, 0, "session_start", title="A", extra_params=extra)])
    with pytest.raises(Exception):
        landing_pages(bad).collect()


def test_null_params_give_null_session(spark):
    row = event("u1", None, 0, "page_view")
    row["event_params"] = None
    assert events_df(spark, [row]).select(session_id()).first()[0] is None

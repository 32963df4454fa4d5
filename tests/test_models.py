"""Models and graphs checked against brute-force versions and held-out quality bars."""

import itertools
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from clickpath.plans import queries as Q
from tests.compare import duck


def _brute_markov(paths):
    counts = Counter()
    for labels, converted in paths:
        merged = [k for k, _ in itertools.groupby(labels)]
        states = ["START", *merged, "CONV" if converted else "NULL"]
        counts.update(zip(states, states[1:]))
    names = ["START", "landPLP", "landPDP", "clicked_promotion", "search", "CONV", "NULL"]

    def p_conv(removed=None):
        m = np.zeros((7, 7))
        for (a, b), n in counts.items():
            m[names.index(a), names.index(b)] = n
        if removed:
            i = names.index(removed)
            m[i, :] = 0
            m[i, 6] = 1
        tot = m.sum(axis=1, keepdims=True)
        m = np.divide(m, tot, out=np.zeros_like(m), where=tot > 0)
        x = np.zeros(7)
        x[5] = 1.0
        for _ in range(10_000):
            x_new = m @ x
            x_new[5], x_new[6] = 1.0, 0.0
            x = x_new
        return x[0]

    base = p_conv()
    used = {lab for labels, _ in paths for lab in labels}
    removal = {c: 1 - p_conv(c) / base for c in used}
    total = sum(removal.values())
    conversions = sum(1 for _, conv in paths if conv)
    return {c: (r, r / total * conversions) for c, r in removal.items()}


def _brute_pagerank(con, damping=0.85):
    rows = con.sql("""
        SELECT user_pseudo_id, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
          event_timestamp AS ts,
          split_part(lower(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value), '?', 1) AS page
        FROM web_events WHERE event_name = 'page_view' AND table_suffix BETWEEN '20201101' AND '20210131'
    """).fetchall()
    pages = sorted({r[3] for r in rows}, key=lambda x: (x is None, x))
    ix = {p: i for i, p in enumerate(pages)}
    by_session = defaultdict(lambda: defaultdict(list))
    for user, sid, ts, page in rows:
        if sid is not None:
            by_session[(user, sid)][ts].append(page)
    w = np.zeros((len(pages), len(pages)))
    for instants in by_session.values():
        times = sorted(instants)
        for t0, t1 in zip(times, times[1:]):
            for a in instants[t0]:
                for b in instants[t1]:
                    if a != b:
                        w[ix[a], ix[b]] += 1
    n = len(pages)
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(100_000):
        dangling = r[out == 0].sum()
        flow = (r[out > 0] / out[out > 0]) @ w[out > 0]
        new = (1 - damping) / n + damping * (flow + dangling / n)
        if np.abs(new - r).max() < 1e-14:
            r = new
            break
        r = new
    return dict(zip(pages, r))


def test_page_rank_matches_power_iteration(spark, small_dir):
    got = {r.page: r.score for r in Q.page_flow_rank(spark, small_dir).collect()}
    want = _brute_pagerank(duck(small_dir))
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for page, score in want.items():
        assert got[page] == pytest.approx(score, abs=1e-9)


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")

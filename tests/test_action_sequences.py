"""Frequent action sequences against enumeration of every subsequence."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from clickpath.operators.patterns import frequent_sequences
from clickpath.plans import queries as Q
from clickpath.rules import JOURNEY_LABELS

LABELS = (*JOURNEY_LABELS.discovery, *JOURNEY_LABELS.stages)
FUNNEL = "user_pseudo_id string, session_id long, ts long, stage int"
DISCOVERY = "user_pseudo_id string, session_id long, ts long, rule int"


def enumerated(sessions, least_percent, longest=None):
    """All sequences that enough sessions contain, from every choice of places in each session."""
    found, buying = Counter(), Counter()
    for actions in sessions:
        held = {c for n in range(2, (longest or len(actions)) + 1) for c in combinations(actions, n)}
        found.update(held)
        buying.update(held if "6.purchase" in actions else ())
    return {(" > ".join(s), len(s), n, buying[s]) for s, n in found.items() if 100 * n >= least_percent * len(sessions)}


def test_made_up_sessions_match_enumeration(spark):
    """Random sessions with repeated rows, simultaneous actions, no browser and long runs of one action."""
    rng, funnel, discovery, sessions = random.Random(3), [], [], []
    for n in range(40):
        user, day = (None if n == 0 else f"u{n // 2}"), 86_400_000_000
        rows = {(rng.randrange(6) * day // 2, rng.choice((0, 3, 4, 4, 6, 9))) for _ in range(rng.randrange(1, 9))}
        if n % 4 == 0:
            rows |= {(10 * day + i, 4) for i in range(5)}
        sessions.append(tuple(LABELS[a] for _, a in sorted(rows)))
        for ts, action in [*rows, *rows]:
            (funnel if action > 3 else discovery).append((user, n, ts, action - 3 if action > 3 else action + 1))
    funnel += [("u1", None, 1, 6)] * 50
    result = frequent_sequences(spark.createDataFrame(funnel, FUNNEL), spark.createDataFrame(discovery, DISCOVERY), 15)
    rows = [tuple(r) for r in result.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == enumerated(sessions, 15)
    assert max(r[1] for r in rows) > 3


def test_no_sessions_give_no_sequences(spark):
    assert frequent_sequences(spark.createDataFrame([], FUNNEL), spark.createDataFrame([], DISCOVERY)).count() == 0


def test_pairs_and_triples_of_the_export(spark, small_dir):
    log = Q.action_log(spark, small_dir).where("session_id is not null")
    actions = defaultdict(set)
    for r in log.collect():
        actions[r.user_pseudo_id, r.session_id].add((r.hit_time, LABELS.index(r.disco_action or r.funnel_action)))
    sessions = [tuple(LABELS[a] for _, a in sorted(rows)) for rows in actions.values()]
    found = {tuple(r) for r in Q.frequent_action_sequences(spark, small_dir).where("length <= 3").collect()}
    assert found == enumerated(sessions, 5, longest=3)

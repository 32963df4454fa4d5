"""Places stay balanced while linked documents gather, and cut edges are counted right."""

import random
from collections import Counter, defaultdict

from clickpath.llm import sharding


def test_planned_swaps_pair_every_move():
    rng = random.Random(2)
    for _ in range(50):
        wishes = {(s, t): rng.randrange(1, 30) for s in range(5) for t in (*range(5), sharding.ANYWHERE) if s != t and rng.random() < 0.6}
        numbers, taken = defaultdict(set), Counter()
        for shard, wish, after, until, to, shift in sharding.planned_swaps(wishes):
            assert 0 <= after < until <= wishes[shard, wish] and wish in (to, sharding.ANYWHERE)
            taken[shard, wish] += until - after
            moved = {rank + shift for rank in range(after + 1, until + 1)}
            assert not moved & numbers[shard, to]
            numbers[shard, to] |= moved
        assert all(taken[k] <= n for k, n in wishes.items())
        assert all(numbers[s, t] == numbers[t, s] for s, t in list(numbers))


def test_documents_with_several_links(spark):
    """Chains of documents that share a link with the one before and the one after; every cut edge is reported."""
    docs = spark.range(400).withColumnRenamed("id", "doc_id")
    pairs = [(d, 1000 + d // 2) for d in range(200)] + [(d, 5000 + (d + 1) // 2 % 10 + d // 20 * 10) for d in range(200)]
    links = spark.createDataFrame([*pairs, *pairs, (3, None), (9999, 1001)], "doc_id long, link long")
    rows = {r.doc_id: r for r in sharding.balanced_shards(docs, links, shards=4).collect()}
    assert sorted((r.shard, r.slot) for r in rows.values()) == [(s, i) for s in range(4) for i in range(100)]
    members = defaultdict(set)
    for doc, link in pairs:
        members[link].add(doc)
    apart = Counter()
    for group in members.values():
        for doc in group:
            apart[doc] += sum(rows[doc].shard != rows[other].shard for other in group)
    assert {d: r.apart for d, r in rows.items()} == {d: apart[d] for d in rows}
    assert sum(apart.values()) / 2 < 100  # of about 200 edges; by chance three in four would be cut

"""The filter audit against applying the filters one after another to every document."""

import re
from itertools import permutations

from clickpath.llm import filter_audit

WORDS = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    (1, None, "a"), (2, "", None), (3, WORDS, "a"), (4, WORDS, "a"), (5, WORDS, ""), (6, WORDS + " #", "b"),
    (7, "same " * 80, "b"), (8, WORDS.upper(), "b"), (9, WORDS.upper(), "a"), (10, "SHORT & loud", "b"), (11, WORDS + " Ünï", "b"),
    (12, "x y " * 40 + WORDS, "a"), (13, "word\x0bword\x0c" * 30, "a"), (14, WORDS * 3000, "b"), (15, WORDS + " #", "a"),
]
LABELS = [(1, 1, 0), (3, 1, 0), (4, 1, 1), (6, 1, None), (7, None, 1), (8, 0, 1), (9, 1, 1), (9, 0, 0), (99, 1, 1), (None, 1, 1)]
SCHEMA = "doc_id long, text string, source string, mask int, quality int, part string"


def plain_audit(texts, labels):
    """Rows of the audit, found by running all 120 orders over the documents."""
    good = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, t in labels if t == 1}
    docs = []
    for doc_id, text, source in texts:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": any((other or "") == text and i < doc_id for i, other, _ in texts),
        }
        docs.append((doc_id, source or "", {f for f, failed in fails.items() if failed}))
    rows = {}
    for part in {p for _, p, _ in docs}:
        mine = [(i, fails) for i, p, fails in docs if p == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [i for i, fails in left if name in fails]
                left = [(i, fails) for i, fails in left if name not in fails]
                total[name] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for _, f in mine) - len(gone), sum(f == {name} for _, f in mine),
                    len(good & set(gone)), len(toxic & set(gone)),
                ]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(total[order[step - 1]])
    return {k: tuple(v) for k, v in rows.items()}


def test_equals_every_order_run_in_turn(spark):
    docs = spark.createDataFrame([(i, t, s, 0, 7, "x") for i, t, s in TEXTS], SCHEMA).repartition(4)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(docs, labels).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == plain_audit(TEXTS, LABELS)
    assert len(found) == 3 * 120 * 5


def test_no_documents_and_no_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(spark.createDataFrame([], SCHEMA), labels).count() == 0
    one = filter_audit.audit_filters(spark.createDataFrame([(None, "a b", "s", 0, 7, "x")] * 2, SCHEMA), labels)
    assert {(r.kept, r.good_lost) for r in one.where("filter_order = 'EABCD' and step = 1").collect()} == {(1, 0)}


def test_gray_walk_counts_every_subset():
    cells = [(mask, (1 << mask, mask)) for mask in range(8)]
    states = filter_audit.subset_survivors(cells, 3)
    for active in range(8):
        left = [counts for mask, counts in cells if not mask & active]
        assert states[active] == tuple(map(sum, zip(*left)))

"""Licence scans and exact duplicates against plain Python, on made-up texts."""

import random
import re

from clickpath.llm import exact, licenses

NOT_WORD = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_every_notice_is_found_alone(spark):
    texts = [f"Some file, some code.\n{t.text.capitalize()}; other words" for t in licenses.NOTICES]
    assert len(texts) >= 25
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: r.labels.split(",") for r in rows}
    for i, notice in enumerate(licenses.NOTICES):
        named = {t.label for t in licenses.PHRASES + licenses.NOTICES if f" {t.text} " in f" {notice.text} "}
        assert set(found[i]) == named


def test_licence_phrases_match_a_search_at_every_place(spark):
    rng = random.Random(4)
    parts = "GNU general public license LICENSE apache Apache cc by CC-BY mit Ä9 é , . - \n <b> x".split(" ")
    texts = ["".join(rng.choice(parts) + rng.choice([" ", " ", "-", "\t"]) for _ in range(rng.choice([3, 60, 400]))) for _ in range(80)]
    texts += [None, "", "gnu general public", "license mit", "x" * 100_000 + " mit license", "cc by " * 50_000]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or "")
        words = [w for w in NOT_WORD.split(text) if w]
        places = [
            (i, p.label) for p in licenses.PHRASES for i in range(len(words)) if words[i : i + len(p.text.split())] == p.text.split()
        ]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))
        )


def test_equal_texts_are_found_beyond_the_frequent_ones(spark):
    """More repeated texts than the sketch has room for, beside one that a third of all rows share."""
    texts = [f"pair {i // 2}" for i in range(60)] + ["often\t here"] * 40 + ["often here", None, "", " "] + [f"single {i}" for i in range(20)]
    random.Random(2).shuffle(texts)
    rows = exact.exact_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5), counters=8)
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    expected = {(i, ids[0], len(ids), i == ids[0]) for ids in groups.values() for i in ids}
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows.collect()} == expected

"""Every operator on small made-up documents: NULL, blank, long and repeated texts, extra columns, and no rows."""

import hashlib
import math
import os
import random
from itertools import combinations

import numpy as np
import pytest

from clickpath.llm import (
    anchors, backoff, decontaminate, exact, licenses, near_duplicates, packing, phrases, quality, repeated_bytes, sharding,
)

_random = random.Random(5)
LONG = " ".join(_random.choice("alpha beta gamma delta epsilon zeta eta theta Über ça".split()) + str(i) for i in range(4000))
PASSAGE = " ".join(f"shared{i}" for i in range(60))
TEXTS = [
    None, "", " \n\t ", "one", "The MIT License, and MIT licence.", LONG, LONG, LONG + " tail",
    f"before {PASSAGE} after", f"other {PASSAGE}", "a b c d e f g h", "a  b c\nd e f g h", "<|endoftext|> x  　y  z",
]
SCHEMA = "doc_id long, text string, digest string, component string, count int, words array<int>, label string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "c", None, None, None) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_no_documents_give_no_rows(spark, nothing):
    items = spark.createDataFrame([(1, PASSAGE)], "item_id int, text string")
    links = spark.createDataFrame([], "doc_id long, link long")
    weights = quality.fit_quality(nothing.selectExpr("doc_id", "text", "1 as quality"))
    for result in (
        licenses.scan_licenses(nothing), exact.exact_duplicates(nothing), near_duplicates.near_duplicates(nothing),
        decontaminate.find_benchmark_overlaps(nothing, items), packing.pack_documents(nothing, tokenizer()),
        sharding.balanced_shards(nothing, links), quality.score_quality(nothing, weights),
        phrases.remove_repeated_passages(nothing), repeated_bytes.remove_repeated_bytes(nothing),
    ):
        assert result.count() == 0
    assert backoff.score_texts(nothing, nothing.doc_id > 0).count() == 0


def test_licenses(docs):
    rows = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert len(rows) == len(TEXTS)
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].labels) == (0, 0, None, "")
    assert (rows[4].n_words, rows[4].n_base, rows[4].first_word, rows[4].last_word, rows[4].base_labels) == (6, 1, 1, 1, "mit")


def test_license_notice_with_one_changed_word(spark):
    notice = licenses.NOTICES[3].text.replace("modification", "changes")
    rows = licenses.scan_licenses(spark.createDataFrame([(1, f"x {notice} y"), (2, "cc by and cc-by-nc 4.0")], "doc_id long, text string"))
    found = {r.doc_id: (r.labels, r.n_base) for r in rows.collect()}
    assert found == {1: ("bsd", 0), 2: ("cc-by,cc-by-nc", 2)}


def test_exact_duplicates(docs):
    rows = {r.doc_id: r for r in exact.exact_duplicates(docs).collect()}
    assert {i: r.keep_id for i, r in rows.items() if not r.kept} == {1: 0, 6: 5, 11: 10}
    assert rows[11].group_size == 2 and rows[0].text_sha256 == hashlib.sha256(b"").hexdigest()


def test_near_duplicates(docs):
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, shingle_words=4).collect()}
    assert [rows[i].n_shingles for i in (0, 1, 2, 3)] == [0, 0, 0, 1]
    assert {i: r.component_id for i, r in rows.items() if not r.kept} == {6: 5, 7: 5, 9: 8, 11: 10}


def test_near_duplicates_match_every_pair(spark):
    """Copies with random edits around the limit, compared with all pairs."""
    rng, texts = random.Random(1), []
    for _ in range(12):
        words = [str(rng.randrange(10_000)) for _ in range(120)]
        for edits in (0, 1, 2, 3, 5, 8):
            copy = list(words)
            for place in rng.sample(range(120), edits):
                copy[place] = str(rng.randrange(10_000))
            texts.append(" ".join(copy))
    sets = [{tuple(t.split()[i : i + 4]) for i in range(117)} for t in texts]
    component = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, 4).collect()} == dict(enumerate(component))


def test_benchmark_overlaps_survive_substitutions(spark, docs):
    words = PASSAGE.split()
    words[20] = words[41] = "changed"
    items = spark.createDataFrame([(7, " ".join(words)), (8, "too short"), (9, None), (None, PASSAGE)], "item_id int, text string")
    rows = {(r.doc_id, r.item_id): (r.start_word, r.n_words, r.n_equal) for r in decontaminate.find_benchmark_overlaps(docs, items).collect()}
    assert rows == {(8, 7): (1, 60, 58), (9, 7): (1, 60, 58)}


def test_short_benchmark_item_with_a_changed_word(spark):
    """Three equal words, a changed one and twelve equal ones are an overlap, though neither side is."""
    item = [f"w{i}" for i in range(16)]
    text = " ".join(["before", *item[:3], "changed", *item[4:], "after"])
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id int, text string")
    assert [tuple(r) for r in decontaminate.find_benchmark_overlaps(docs, items).collect()] == [(1, 7, 1, 16, 15)]


@pytest.mark.parametrize("length", range(13, 23))
def test_a_seed_fits_wherever_words_are_changed(length):
    """Every placement of changed words that leaves a passage an overlap: 13 equal words, four for each changed one."""
    changes = min(length // 5, length - 13)
    seeds = [sum(1 << (start + place) for place in seed) for seed in decontaminate.SEEDS for start in range(length - seed[-1])]
    for places in combinations(range(1, length - 1), changes):
        changed = sum(1 << place for place in places)
        assert any(not seed & changed for seed in seeds), places


@pytest.mark.parametrize("period", range(5, 14))
def test_a_seed_fits_between_regular_changes(period):
    fits = [all((start + place) % period for place in seed) for seed in decontaminate.SEEDS for start in range(period)]
    assert any(fits)


def test_longest_overlap_matches_every_stretch():
    rng = random.Random(4)
    for _ in range(300):
        equal = [rng.random() < 0.8 for _ in range(rng.randrange(45))]
        longest = 0
        for i in range(len(equal)):
            for j in range(i + 1, len(equal) + 1):
                same = sum(equal[i:j])
                if equal[i] and equal[j - 1] and same >= 13 and same >= 4 * (j - i - same):
                    longest = max(longest, j - i)
        start, end, same = decontaminate.longest_overlap(np.array(equal, dtype=bool), 13)
        assert end - start == longest and same == sum(equal[start:end])


@pytest.mark.parametrize("partition_pieces", [4, 1000])
def test_packing_round_trip(docs, partition_pieces):
    import zlib

    from tokenizers import Tokenizer

    rows = packing.pack_documents(docs, tokenizer(), capacity=256, partition_pieces=partition_pieces).collect()
    encode = Tokenizer.from_file(tokenizer()).encode
    held: dict = {}
    for r in rows:
        ids = np.array(encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [2], dtype="<u4")
        assert zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in held.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    lengths = np.array([r.length for r in rows])
    needed = packing.lower_bound(lengths, 256)
    # Four pieces at a time cannot be packed as tightly as all together.
    assert needed <= len(held) <= needed + (1 if partition_pieces == 1000 else 3)


def test_shards_differ_by_one_row_and_keep_links(spark):
    docs = spark.range(103).withColumnRenamed("id", "doc_id")
    links = docs.selectExpr("doc_id", "case when doc_id < 60 then doc_id div 3 end as link")
    rows = sharding.balanced_shards(docs, links, shards=4).collect()
    shards = {r.doc_id: r.shard for r in rows}
    sizes = [sorted(r.slot for r in rows if r.shard == s) for s in range(4)]
    assert sorted(map(len, sizes)) == [25, 26, 26, 26] and all(s == list(range(len(s))) for s in sizes)
    assert sum(len({shards[3 * g + i] for i in range(3)}) > 1 for g in range(20)) <= 4


def test_one_link_larger_than_a_shard(spark):
    docs = spark.range(40).withColumnRenamed("id", "doc_id")
    rows = sharding.balanced_shards(docs, docs.selectExpr("doc_id", "1L as link"), shards=4).groupBy("shard").count().collect()
    assert sorted(r["count"] for r in rows) == [10, 10, 10, 10]


def test_large_links_take_as_few_shards_as_they_need(spark):
    docs = spark.range(320).withColumnRenamed("id", "doc_id")
    link = "case when doc_id % 3 = 0 then 1L when doc_id % 3 = 1 and doc_id < 45 then 2L when doc_id > 200 then 100 + doc_id div 6 end"
    rows = sharding.balanced_shards(docs, docs.selectExpr("doc_id", f"{link} as link"), shards=16).collect()
    assert sorted((r.shard, r.slot) for r in rows) == [(s, i) for s in range(16) for i in range(20)]
    assert len({r.doc_id for r in rows}) == 320
    assert len({r.shard for r in rows if r.doc_id % 3 == 0}) == 6  # 107 rows, 20 to a shard
    assert len({r.shard for r in rows if r.doc_id % 3 == 1 and r.doc_id < 45}) == 1


def test_quality_learns_from_bad_passages(spark, docs):
    """Made-up labels: shouted texts are poor."""
    rng = random.Random(3)
    texts = [" ".join("".join(rng.sample("abcdefgh", 5)) for _ in range(100)) for _ in range(120)]
    rows = [(i, t.upper() + "!!" if i % 3 == 0 else t, int(i % 3 > 0)) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    weights = quality.fit_quality(table.where("doc_id < 80"))
    scores = {r.doc_id: r.score for r in quality.score_quality(table, weights).collect()}
    assert all((scores[i] >= 0.5) == bool(good) for i, _, good in rows)
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, weights).collect())
    kept = quality.keep_good(docs, weights, threshold=0.0)
    assert kept.count() == len(TEXTS) and kept.columns == docs.columns


def test_repeated_passages(docs):
    rows = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in phrases.remove_repeated_passages(docs).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows[0] == (0, 0, digest("")) and rows[11] == (8, 0, digest("a b c d e f g h"))
    assert rows[5] == rows[6] == (4000, 4000, digest("")) and rows[7] == (4001, 4000, digest("tail"))
    assert rows[8] == (62, 60, digest("before after")) and rows[9] == (61, 60, digest("other"))


def test_repeated_bytes_match_every_position(spark, docs):
    rng = random.Random(2)
    parts = ["".join(rng.choice("ab é\n") for _ in range(rng.randrange(30, 90))) for _ in range(12)]
    texts = TEXTS[:5] + ["".join(rng.choices(parts, k=rng.randrange(1, 9))) for _ in range(60)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    seen: set = set()
    expected = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        windows = [data[j : j + 50] for j in range(len(data) - 49)]
        gone = [False] * len(data)
        for j, window in enumerate(windows):
            if window in seen:
                gone[j : j + 50] = [True] * 50
        seen.update(windows)
        spans = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        expected[i] = (len(data), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest())
    found = repeated_bytes.remove_repeated_bytes(table).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == expected
    assert repeated_bytes.remove_repeated_bytes(docs).count() == len(TEXTS)


def test_backoff_probabilities_sum_to_one(spark):
    """All continuations of one word, an unknown one included, share a probability of one."""
    learned = [(i, t) for i, t in enumerate(["a b a c", "a b", "b c a b", None, ""])]
    asked = [(100 + i, f"a {w}") for i, w in enumerate(["a", "b", "c", "new"])] + [(200, "a")]
    docs = spark.createDataFrame(learned + asked, "doc_id long, text string")
    rows = {r.doc_id: r for r in backoff.score_texts(docs, docs.doc_id < 100).collect()}
    assert rows[3].n_tokens == 1 and rows[100].train_tokens == 15 and rows[103].n_known == 2
    # Texts "a w" differ from the text "a" by w and by what follows w; compare first steps only.
    alone = spark.createDataFrame(learned + [(300, "a"), (301, "")], "doc_id long, text string")
    again = {r.doc_id: r.score for r in backoff.score_texts(alone, alone.doc_id < 100).collect()}
    assert again[300] == pytest.approx(rows[200].score) and again[301] == pytest.approx(rows[3].score)


def test_backoff_looks_at_two_words_before(spark):
    """Scores equal the model's definition, evaluated word by word; pairs alone could not tell "a b c" from "a b e"."""
    rng = random.Random(6)
    learned = ["a b c", "d b e"] * 4 + [" ".join(rng.choices("abcdefgh", k=rng.randrange(9))) for _ in range(40)]
    asked = ["a b c", "a b e", "h new a b", "", "c c c c"]
    docs = spark.createDataFrame(list(enumerate(learned + asked)), "doc_id long, text string").repartition(4)
    scores = {r.doc_id: r.score for r in backoff.score_texts(docs, docs.doc_id < len(learned)).collect()}

    after = [{}, {}, {}]
    for text in learned:
        tokens = ["<", "<", *text.split(), ">"]
        for i in range(2, len(tokens)):
            for n in range(3):
                seen = after[n].setdefault(tuple(tokens[i - n : i]), {})
                seen[tokens[i]] = seen.get(tokens[i], 0) + 1
    often = [[c for seen in level.values() for c in seen.values()] for level in after]
    ratios = [backoff.discounts([level.count(r) for r in range(1, 7)]) for level in often]
    words = after[0][()]

    def chance(history, word):
        if not history:
            return (words.get(word, 0) + 0.1) / (sum(words.values()) + 0.1 * (len(words) + 1))
        seen = after[len(history)].get(history, {})
        mass = {w: c * ratios[len(history)][min(c, 6)] / (sum(seen.values()) + 1) for w, c in seen.items()}
        if word in mass:
            return mass[word]
        return (1 - sum(mass.values())) / (1 - sum(chance(history[1:], w) for w in seen)) * chance(history[1:], word)

    assert sum(chance(("a", "b"), w) for w in [*words, "new"]) == pytest.approx(1)
    for i, text in enumerate(asked, start=len(learned)):
        tokens = ["<", "<", *text.split(), ">"]
        assert scores[i] == pytest.approx(sum(math.log10(chance(tuple(tokens[j - 2 : j]), tokens[j])) for j in range(2, len(tokens))))


def test_bitmap_keeps_every_wanted_document(spark):
    docs = spark.range(-3000, 3000).selectExpr("id as doc_id", "'t' as text")
    wanted = docs.where("doc_id % 7 = 0").select("doc_id")
    kept = anchors.keep_likely(docs, wanted)
    assert kept.columns == docs.columns and kept.join(wanted, "doc_id").count() == wanted.count()
    assert kept.count() < wanted.count() + 10

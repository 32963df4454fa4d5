"""Repeated passages against a plain search for every window, and what the automata find."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clickpath.llm import phrases
from clickpath.llm.textblocks import BLOCK_BYTES, text_blocks, window_hashes, words


def plain_search(texts, window):
    """(n_words, n_removed, kept_sha256) of every text."""
    split = [(t or "").encode().split() for t in texts]
    windows = [[hash(tuple(s[i : i + window])) for i in range(len(s) - window + 1)] for s in split]
    seen, rows = Counter(h for w in windows for h in w), []
    for text, starts in zip(split, windows, strict=True):
        keep, until = [], 0
        for i, word in enumerate(text):
            if i < len(starts) and seen[starts[i]] > 1:
                until = i + window
            if i >= until:
                keep.append(word)
        rows.append((len(text), len(text) - len(keep), hashlib.sha256(b" ".join(keep)).hexdigest()))
    return rows


def made_up_texts(rng):
    """Texts of few different words that share passages just below, at and above 35 words, within and across texts."""
    word = lambda: rng.choice(("alpha", "Alpha", "beta", "ça", "x", "y")) + str(rng.randrange(40))
    passages = [[word() for _ in range(n)] for n in (34, 35, 36, 50, 120)]
    texts = [None, "", " \t", "one", " ".join(passages[1]), " ".join(["same"] * 34), " ".join(["again"] * 36), " ".join(["hot"] * 3000)]
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.4 else [word() for _ in range(rng.randrange(60))] for _ in range(rng.randrange(1, 7))]
        texts.append(rng.choice((" ", "\n", "  ")).join(w for part in parts for w in part))
    return texts + texts[-3:] * 2


@pytest.mark.parametrize("seed", [1, 2])
def test_every_repeated_window_is_found(spark, seed):
    texts = made_up_texts(random.Random(seed))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in phrases.remove_repeated_passages(docs).collect()}
    assert rows == dict(enumerate(plain_search(texts, 35)))


def test_text_longer_than_a_block(spark):
    rng = np.random.default_rng(1)
    long = [f"w{n}" for n in rng.integers(0, 1 << 40, BLOCK_BYTES // 12)]
    texts = [" ".join(long), " ".join(["before", *long[-40:]]), " ".join(long[5:39])]
    assert len(texts[0]) > BLOCK_BYTES
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.n_removed for r in phrases.remove_repeated_passages(docs).collect()}
    assert rows == {0: 40, 1: 40, 2: 0}


def test_automaton_finds_places_that_no_row_names():
    """A document names its phrase once; the windows around all three places are proposed."""
    phrase = [f"p{i}" for i in range(phrases.PHRASE)]
    text = []
    for part in range(3):
        text += [f"{part}-{i}" for i in range(40)] + phrase
    column = pa.array([" ".join(text), "unrelated " * 50])
    named = window_hashes(words(next(text_blocks(column)), lower=False).hashes, phrases.PHRASE)[40]
    batch = pa.RecordBatch.from_arrays(
        [pa.array([7, 8]), column, pa.array([[int(np.uint64(named).view(np.int64))], []], type=pa.list_(pa.int64()))], names=["doc_id", "text", "phrases"]
    )
    (found,) = phrases._proposed(35)([batch])
    ends = [52 * part + 52 for part in range(3)]
    expected = {s for e in ends for s in range(max(0, e - 35), e - phrases.PHRASE + 1) if s + 35 <= len(text)}
    assert set(found.column("start").to_pylist()) == expected and set(found.column("doc_id").to_pylist()) == {7}

"""The stages from raw documents to training sequences, one by one and together, on made-up tables with odd rows."""

import os
import random
import tempfile

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, n):
    return " ".join(rng.choice(["river", "stone", "window", "garden", "letter", "winter"]) + str(rng.randrange(400)) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark):
    """Fluent documents are good and runs of symbols poor; the last ones are copies, near copies and a benchmark passage."""
    rng = random.Random(8)
    good = [". ".join(sentence(rng, 12).capitalize() for _ in range(8)) + "." for _ in range(60)]
    poor = [" ".join(rng.choice(["$$", "##", "BUY", "!!!", "|", "x"]) for _ in range(90)) for _ in range(60)]
    passage = sentence(rng, 40)
    near = good[1].split(" ")
    near[50] = "changed"
    texts = good + poor + [good[0].replace(" ", "\n"), " ".join(near), f"{good[2]} {passage} {good[3]}", good[4] * 30, None, "", None]
    folder = tempfile.mkdtemp(prefix="clickpath-corpus-")
    rows = [(i, t, None, "s", None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, int(i < 60), 0) for i in range(120)] + [(121, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet")


def ids(kept):
    return {r.doc_id for r in kept.select("doc_id").collect()}


def test_quality_keeps_good_documents_and_drops_poor_ones(spark, tables, docs):
    kept = corpus_pipeline.keep_good_documents(spark, docs, tables)
    assert kept.columns == docs.columns
    assert len(ids(kept) & set(range(60))) >= 58 and len(ids(kept) & set(range(60, 120))) <= 2


def test_one_of_equal_texts_stays(spark, tables, docs):
    kept = corpus_pipeline.keep_one_of_equal_texts(spark, docs, tables)
    assert kept.columns == docs.columns
    assert ids(docs) - ids(kept) == {120, 125, 126}  # a copy with other white space; the first empty text stays


def test_one_of_near_copies_stays(spark, tables, docs):
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs.where("doc_id < 60 or doc_id > 119"), tables)
    assert kept.columns == docs.columns
    assert {120, 121} <= set(range(127)) - ids(kept) and set(range(60)) | {122, 124, 125, 126} <= ids(kept)


def test_documents_with_benchmark_passages_go(spark, tables, docs):
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, tables)
    assert kept.columns == docs.columns
    assert ids(docs) - ids(kept) == {122}


def test_packing_gives_every_document_a_place(spark, tables, docs):
    pieces = corpus_pipeline.pack_into_sequences(spark, docs, tables).collect()
    assert {p.doc_id for p in pieces} == ids(docs)
    filled = {}
    for p in pieces:
        filled[p.sequence_id] = filled.get(p.sequence_id, 0) + p.length
    assert max(filled.values()) <= 1024


def test_all_stages_take_effect_together(spark, tables):
    assert len(corpus_pipeline.STAGES) == 5 and os.path.isdir(tables)
    packed = ids(corpus_pipeline.run(spark, tables))
    assert not packed & {120, 121, 122} and len(packed & set(range(60))) >= 58 and len(packed & set(range(60, 120))) <= 2


def test_no_documents_pass_every_stage(spark, tables, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0

"""The stages of the corpus pipeline, one by one and together, on a small made-up corpus."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from logloom.llm.queries import vocabulary

# The columns score, size, id and fp carry names that stages use for their own.
SCHEMA = "doc_id long, text string, source string, score string, size string, id string, fp string"
# Made-up sentences; "grunk" stands for an insult.
CLEAN = {i: f"Plain text number {i} of topic {i * i}. It says nothing bad. All is well here" for i in range(60)}
TOXIC = {i: f"Plain text number {i} of topic {i * i}. You are a grunk indeed. All is well here" for i in range(100, 160)}
EXACT = {200: CLEAN[0].replace(" ", "\n"), 201: CLEAN[0]}
NEAR = {300: CLEAN[1].upper(), 301: CLEAN[1].lower()}
ODD = {400: None, 401: "", 402: " \t"}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {**CLEAN, **TOXIC, **EXACT, **NEAR, **ODD}
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "a", "b", "c", "d") for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(os.path.join(folder, "documents.parquet"))
    labels = [(i, int(i in TOXIC)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.read.parquet(os.path.join(corpus, "documents.parquet"))


def kept(result, docs):
    assert result.columns == docs.columns
    rows = result.collect()
    assert all((r.score, r["size"], r.id, r.fp) == ("a", "b", "c", "d") for r in rows)
    return sorted(r.doc_id for r in rows)


def test_toxic_documents_go_and_all_others_stay(spark, corpus, docs):
    assert kept(corpus_pipeline.reject_toxic(spark, docs, corpus), docs) == sorted({*CLEAN, *EXACT, *NEAR, *ODD})


def test_one_of_each_group_of_exact_copies_stays(spark, corpus, docs):
    left = set(kept(corpus_pipeline.drop_exact_copies(spark, docs, corpus), docs))
    assert {*CLEAN, *TOXIC, *NEAR} - {0} <= left
    assert len(left & {0, *EXACT}) == 1 and len(left & {*ODD}) == 1


def test_one_of_each_group_of_near_copies_stays(spark, corpus, docs):
    left = set(kept(corpus_pipeline.drop_near_copies(spark, docs, corpus), docs))
    assert len(left & {1, *NEAR}) == 1 and len(left & {0, *EXACT}) == 1 and len(left & {*ODD}) == 1


def test_the_mix_holds_every_document(spark, corpus, docs):
    mixed = kept(corpus_pipeline.mix_sources(spark, docs, corpus), docs)
    assert set(mixed) == {*CLEAN, *TOXIC, *EXACT, *NEAR, *ODD}
    assert 1.4 * docs.count() < len(mixed) < 1.6 * docs.count()


def test_all_stages_together(spark, corpus):
    library = Tokenizer.from_file(vocabulary())
    rows = corpus_pipeline.run(spark, corpus).collect()
    left = {r.doc_id for r in rows}
    assert not left & {*TOXIC} and {*CLEAN} - {0, 1} <= left
    assert [len(left & group) for group in ({0, *EXACT}, {1, *NEAR}, {*ODD})] == [1, 1, 1]
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(r.text or "", add_special_tokens=False).ids


def test_an_empty_corpus_stays_empty(spark, corpus, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), corpus).count() == 0

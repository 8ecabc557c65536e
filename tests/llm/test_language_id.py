"""Held-out accuracy, spans of mixed texts, and the path against all paths."""

import itertools
import os

import numpy as np
import pytest
from cohortspark.llm import language_id as LI
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))


@pytest.fixture(scope="module")
def model(docs):
    return LI.fit(docs.where(~LI.held_out("doc_id")), per_language=100)


def test_held_out_accuracy(docs, model):
    rest = docs.where(LI.held_out("doc_id"))
    got = LI.identify(rest, model).join(rest.select("doc_id", "lang"), "doc_id")
    assert got.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.98


def test_spans_of_a_mixed_text(spark, docs, model):
    texts = {r.lang: r.text for r in docs.where(LI.held_out("doc_id") & (F.length("text") > 600)).collect()}
    mixed = texts["en"][:400] + "\n" + texts["de"][:250]  # made up for this test
    row = LI.identify(spark.createDataFrame([(1, mixed)], "doc_id long, text string"), model).first()
    assert [s.lang for s in row.spans] == ["en", "de"] and row.lang_pred == "en"
    assert abs(row.spans[1].start - 401) < 25 and 0.5 < row.score < 0.75


def test_path_matches_all_paths():
    rng = np.random.default_rng(1)
    model = LI.LanguageModel(["a", "b", "c"], np.zeros((3, 1)), np.ones((1, 3), bool), 1.5)
    text = np.repeat([0, 2, 3], [6, 1, 4])
    scores = rng.normal(size=(11, 3)).astype(np.float32)
    got = model.path(scores, text)
    for t in set(text):
        own = scores[text == t]
        value = lambda p: sum(own[i, x] for i, x in enumerate(p)) - 1.5 * sum(a != b for a, b in zip(p, p[1:]))
        assert tuple(got[text == t]) == max(itertools.product(range(3), repeat=len(own)), key=value)


def test_odd_texts(spark, odd_docs, model):
    got = {r.doc_id: r for r in LI.identify(odd_docs, model).collect()}
    assert len(got) == odd_docs.count()
    for r in odd_docs.collect():
        assert (got[r.doc_id].lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")), r.text
    empty = LI.fit(odd_docs.limit(0).withColumn("lang", F.lit("en")))
    assert {r.lang_pred for r in LI.identify(odd_docs, empty).collect()} == {"und"}

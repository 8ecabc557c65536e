"""Quality scores on held-out documents, and on odd texts."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cohortspark.llm import quality
from cohortspark.llm.queries import document_quality
from odd_texts import ODD_TEXTS


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = document_quality(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = found.join(labels, "doc_id").where("held_out").toPandas()
    good = rows["quality"] == 1
    assert len(rows) > 500 and rows["score"].between(0, 1).all()
    assert (rows["predicted"] == rows["quality"]).mean() > 0.97
    assert rows["predicted"][good].mean() > 0.99
    # calibrated: the mean score is the share of good documents
    assert abs(rows["score"].mean() - good.mean()) < 0.02


def test_word_vectors_match_a_loop_over_neighbours(spark):
    texts = ["a b c, a", "b b", None, "", "c"]
    got = quality.word_vectors(spark.createDataFrame([(t,) for t in texts], "text string"))
    sums = np.zeros_like(got, dtype=float)
    for text in texts:
        tokens, _ = quality.hashed_tokens(pa.array([text], pa.string()))
        for i, word in enumerate(tokens):
            for j, other in enumerate(tokens):
                if 0 < abs(i - j) <= quality.REACH:
                    for k in range(quality.ENTRIES):
                        bits = int(other) >> 8 * k
                        sums[int(word) >> 64 - quality.ROW_BITS, bits % quality.DIMENSIONS] += -1 if bits >> 6 & 1 else 1
    full = sums.any(axis=1)
    unit = sums[full] / np.linalg.norm(sums[full], axis=1, keepdims=True)
    unit -= unit.mean(axis=0)
    assert np.allclose(got[full], unit / np.linalg.norm(unit, axis=1, keepdims=True), atol=1e-5)
    assert not got[~full].any()


def test_odd_texts_and_labels(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1), (1, 0), (5, 0), (9, 1), (None, 1), (12, None), (999, 1)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality.score(odd_docs, quality.fit(odd_docs, labels, epochs=2)).collect()}
    assert len(scores) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores.values())
    assert len({scores[i] for i, t in enumerate(ODD_TEXTS) if not (t or "").strip()}) == 1
    alike = [i for i, t in enumerate(ODD_TEXTS) if t == "the same text"]
    assert scores[alike[0]] == scores[alike[1]]
    unlabelled = quality.fit(odd_docs, labels.where(F.lit(False)))
    assert {r["score"] for r in quality.score(odd_docs, unlabelled).collect()} == {0.5}
    assert quality.score(odd_docs.where("doc_id < 0"), unlabelled).collect() == []

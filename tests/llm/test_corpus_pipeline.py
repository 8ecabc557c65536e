"""Stages of the corpus pipeline on small made-up corpora."""

import numpy as np

import corpus_pipeline as P


def test_short_shared_lines_stay_in_one_document(spark):
    docs = spark.createDataFrame([(i, f"text of number {i}\nand so on.", 0) for i in range(12)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: r.text for r in P.drop_shared_lines(spark, docs, "").collect()}
    assert got == {i: f"text of number {i}" + "\nand so on." * (i == 0) for i in range(12)}


def test_missing_and_repeated_ids_lose_no_text(spark):
    # made up for this test: two texts under one id, two without an id, and copies
    texts = ["the cat sat on the mat and looked at all of us", "a dog ran over the green field to its old house",
             "we went to the market and bought bread for them", "in the evening they read long letters by the fire"]
    rows = [(1, texts[0], "en"), (1, texts[1], "en"), (None, texts[2], "en"), (None, texts[3], "en"),
            (None, texts[0], "en"), (5, texts[1], "en"), (1, texts[0], "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    key = lambda r: (r[0] or 0, r[1])
    assert sorted(map(tuple, P.keep_known_languages(spark, docs, "").collect()), key=key) == sorted(rows, key=key)
    got = [tuple(r) for r in P.keep_one_of_near_duplicates(spark, docs, "").collect()]
    assert sorted(got, key=key) == sorted(rows[:4], key=key)


def test_extra_columns_of_any_name_come_back(spark, monkeypatch):
    texts = [f"the {w} cat sat on the {w} mat and looked at all of us" for w in ("old", "new", "red")]
    names = "doc_id, text, lang, source, n_chars, key, lang_pred, d1, copy, row, c1".split(", ")
    rows = [(i, t, "en", "a", len(t), *[f"{n} of {i}" for n in names[5:]]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, ", ".join(f"{n} {'long' if n in ('doc_id', 'n_chars') else 'string'}" for n in names))
    for name, stage in P.STAGES[:-1]:
        got = stage(spark, docs, "")
        assert got.columns == names, name
        assert set(map(tuple, got.collect())) <= set(rows), name  # mixing may leave one out


def test_all_stages_in_a_row(spark, tmp_path):
    # made-up prose: two near copies, a line in every document, and a text without letters
    words = "river stone lamp garden window silver morning letter bridge forest candle harbour winter yellow paper".split()
    line = lambda i: " ".join(np.random.default_rng(i).choice(words, 40))
    rows = [(i, f"{line(i)}\nshared by all of them", "en", "a", 1) for i in range(12)]
    rows += [(50, rows[3][1].replace("them", "you"), "en", "a", 1), (51, "12 + 34 = 46", None, "b", 1), (52, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = P.keep_one_of_near_duplicates(spark, P.keep_known_languages(spark, docs, ""), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(12))
    got = P.run(spark, str(tmp_path)).toPandas()
    assert set(got["doc_id"]) <= set(range(12)) and len(got)
    assert (got["n_tokens"] == got["token_ids"].map(len) / 4).all() and (got["n_tokens"] > 20).all()

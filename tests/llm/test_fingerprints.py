"""Fingerprints tell texts apart as their characters do, and find edits."""

from cohortspark.llm import fingerprints as P
from pyspark.sql import functions as F


def test_roots_are_equal_as_texts_are(odd_docs):
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    got = {r.doc_id: r for r in P.fingerprints(odd_docs).collect()}
    for i, a in texts.items():
        assert got[i].n_chars == len(a)
        for j, b in texts.items():
            assert (got[i].fingerprint == got[j].fingerprint) == (a == b)


def test_differing_branches_locate_edits(spark):
    a = "one\ntwo\n\nthree\nfour\n\nfive"
    rows = [(a, a), (a, "one\ntwo\n\nthree\n4\n\nfive"), (a, "one\n2\n\nthree\nfour"), ("a.", "a, b\n\nc")]
    pairs = spark.createDataFrame(rows, "a string, b string").select(
        P.branches(F.col("a")).alias("a"), P.branches(F.col("b")).alias("b"))
    got = [[tuple(p) for p in r[0]] for r in pairs.select(P.edited_paragraphs(F.col("a"), F.col("b"))).collect()]
    assert got == [[], [(1, 1)], [(0, 1), (2, 0)], [(0, 0), (1, 0)]]


def test_likeness(spark):
    rows = [("a b. c d. e", "a b. c d. f", 0.5), ("", "", 1.0), ("x", "y", 0.0), ("a. a. b", "b\na.", 1.0)]
    got = spark.createDataFrame(rows, "a string, b string, want double").select(
        P.likeness(P.leaves(P.branches(F.col("a"))), P.leaves(P.branches(F.col("b")))), "want").collect()
    assert all(r[0] == r[1] for r in got)


def test_long_clauses_keep_what_an_edit_leaves(spark):
    # made up for this test: texts without marks or line ends, some without spaces
    words = " ".join(f"word{i * i}" for i in range(300))
    signs = "".join(chr(0x4e00 + i * i % 5003) for i in range(900))
    short = "ten plain words that no mark or line end ever parts"
    texts = [words, signs, words.replace(" ", ""), short + " and more"]
    rows = [(t, t[:len(t) * 2 // 3] + "x" * (len(t) // 3), 0.0 if len(t) < 100 else 0.5) for t in texts]
    rows += [(t, "new " + t[:500] + " put in " + t[500:], 0.8) for t in texts[:2]]
    got = spark.createDataFrame(rows, "a string, b string, least double").select(
        P.likeness(P.leaves(P.branches(F.col("a"))), P.leaves(P.branches(F.col("b")))), "least").collect()
    assert all(r[0] > r[1] for r in got), got

"""Line dropping against a brute-force count."""

import random
from collections import Counter

import pytest
from cohortspark.llm import line_dedup as L
from odd_texts import ODD_TEXTS


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def brute_force(texts, min_docs, min_chars):
    seen = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} if len(k) >= min_chars)
    out = []
    for t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if seen[key(x)] < min_docs]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


@pytest.fixture(scope="module")
def texts():
    # made up for this test: a few lines shared by many documents, with other case and ends
    rng = random.Random(3)
    shared = ["Terms of use", " terms OF use\t", "É shared", "é shared", "", "  "]
    return ODD_TEXTS + ["\n".join(rng.choice(shared + [f"own {rng.random()}"]) for _ in range(rng.randint(1, 9)))
                        for _ in range(60)]


@pytest.mark.parametrize("min_chars", [1, 10])
def test_matches_brute_force(spark, texts, min_chars):
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, pos int, h1 string")
    got = L.drop_common_lines(docs, min_docs=5, min_chars=min_chars).collect()
    assert [(r.text, r.n_lines, r.n_dropped) for r in sorted(got)] == brute_force(texts, 5, min_chars)


def test_one_document_keeps_a_common_line(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = L.drop_common_lines(docs, min_docs=5, keep_first=True).collect()
    holders = Counter(k for r in got for k in {key(x) for x in r.text.split("\n")} if k)
    assert holders["terms of use"] == holders["é shared"] == 1
    assert set(holders) == {key(x) for t in texts for x in (t or "").split("\n")} - {""}


def test_no_rows(odd_docs):
    assert L.drop_common_lines(odd_docs.limit(0)).count() == 0

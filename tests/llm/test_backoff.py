"""Scores against plain dictionaries of counts."""

import math
import random
from collections import Counter

import pytest
from cohortspark.llm import backoff as S
from odd_texts import ODD_TEXTS


def plain(texts):
    words = ["".join(c if c.isalnum() or ord(c) > 127 else " " for c in (t or "").lower()).split() for t in texts]
    grams = [[Counter(tuple(w[i:i + n]) for i in range(len(w) - n + 1)) for w in words] for n in (1, 2, 3)]
    every = [sum(g, Counter()) for g in grams]
    size = every[0].total()
    for text, w in enumerate(words):
        def others(gram):
            return every[len(gram) - 1][gram] - grams[len(gram) - 1][text][gram]

        def score(gram):
            if len(gram) == 1:
                return (others(gram) or S.BACKOFF) / size
            return others(gram) / others(gram[:-1]) if others(gram) else S.BACKOFF * score(gram[1:])

        yield len(w), sum(math.log(score(tuple(w[max(0, i - 2):i + 1]))) for i in range(len(w)))


@pytest.mark.parametrize("part_words", [S.PART_WORDS, 50])
def test_scores_match_plain_counts(spark, part_words):
    rng = random.Random(1)
    texts = [t for t in ODD_TEXTS if t is None or all(ord(c) < 0x2000 for c in t)]
    texts += [" ".join(rng.choice("a b c the of and word other".split()) for _ in range(rng.randint(1, 60))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, block int").repartition(3)
    got = sorted(S.score_documents(docs, part_words=part_words).collect())
    for r, (n, total) in zip(got, plain(texts), strict=True):
        assert r.n_words == n and math.isclose(r.log_score, total, rel_tol=1e-9, abs_tol=1e-9), texts[r.doc_id]
        assert (r.mean_score is None) == (n == 0)


def test_unseen_words_stay_unseen_among_many(spark):
    # made up for this test: texts of numbers that occur once
    n, texts = 20_000, 20
    docs = spark.range(texts).selectExpr("id AS doc_id", f"array_join(sequence(id * {n}, id * {n} + {n - 1}), ' ') AS text")
    unseen = math.log(S.BACKOFF / (n * texts))
    want = n * unseen + (2 * n - 3) * math.log(S.BACKOFF)
    assert all(math.isclose(r.log_score, want, rel_tol=1e-9) for r in S.score_documents(docs).collect())


def test_blocks_take_little_room(spark):
    # made up for this test: a few words are frequent and most are rare, as in real texts
    rng = random.Random(3)
    texts = [(i, " ".join(f"w{int(rng.paretovariate(0.7)) % 50_000}" for _ in range(5000))) for i in range(20)]
    blocks = S.word_blocks(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1), "doc_id", "text")
    assert blocks.selectExpr("sum(octet_length(words)) / sum(n_words)").first()[0] < 0.8


def test_no_rows(odd_docs):
    assert S.score_documents(odd_docs.limit(0)).count() == 0

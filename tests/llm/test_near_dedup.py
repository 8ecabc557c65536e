"""Signatures against exact similarity, and classes against all pairs."""

import random
from collections import Counter

import numpy as np
from cohortspark.llm import near_dedup as N
from cohortspark.llm.components import connected_components
from odd_texts import ODD_TEXTS


def shingle_counts(text):
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter({text or "": 1})


def jaccard(x, y):
    return (x & y).total() / (x | y).total()


def classes(texts):
    counts, parent = [shingle_counts(t) for t in texts], list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i in range(len(texts)):
        for j in range(i):
            if jaccard(counts[i], counts[j]) >= 0.8:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: root(i) for i in range(len(texts))}


def edited(rng, text, n):
    words = text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = rng.choice(["new", "other", "word"])
    return " ".join(words)


def test_classes_match_all_pairs(spark):
    # made up for this test: copies with few and many edits, chains of edits, a shared passage
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    passage = " ".join(word() for _ in range(60))
    texts = list(ODD_TEXTS[:14])
    for _ in range(12):
        text = " ".join(word() for _ in range(rng.randint(90, 300)))
        texts += [text, text.upper() + "!", edited(rng, text, 2), edited(rng, text, 3), edited(rng, text, 40)]
        texts.append(edited(rng, texts[-2], 3))
        texts.append(passage + " " + " ".join(word() for _ in range(60)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    got = {r.doc_id: r.class_id for r in N.near_duplicates(docs.repartition(4)).collect()}
    assert got == classes(texts)


def test_one_large_bucket_matches_all_pairs(spark, tmp_path):
    # made-up sets: an original, copies at and beyond the threshold, shortened ones, and pairs of copies of copies
    rng = np.random.default_rng(5)
    new = lambda n: rng.integers(0, 2**32, n).astype(np.uint32)
    original, common = new(200), new(12)
    sets = [original]
    for i in range(150):
        kept = rng.permutation(original)[:rng.integers(150, 200)]
        sets.append(np.concatenate([kept, new(rng.integers(0, 25)), common[:rng.integers(0, 13)] if i % 3 else common[:0]]))
        if i % 5 == 0:
            sets.append(np.concatenate([sets[-1][:-rng.integers(1, 30)], new(3)]))
    sets = [np.unique(x) for x in sets]
    elements = spark.createDataFrame([(i, x.tobytes()) for i, x in enumerate(sets)], "id long, elements binary")
    entries = spark.range(len(sets)).selectExpr("id % 2 * 0 AS key", "id")
    got = {r.node: r.component for r in N.linked(entries, elements, 0.8, str(tmp_path)).collect()}
    found = np.arange(len(sets))
    for i, x in enumerate(sets):
        for j in range(i):
            common_size = len(np.intersect1d(x, sets[j], assume_unique=True))
            if common_size >= 0.8 * (len(x) + len(sets[j]) - common_size):
                found[found == max(found[i], found[j])] = min(found[i], found[j])
    assert len(set(found)) > 5
    assert [got.get(i, i) for i in range(len(sets))] == found.tolist()


def test_a_shared_passage_does_not_pair_all_its_texts(spark, tmp_path):
    # made-up sets: an original, and texts that hold parts of it, one common passage and much of their own
    rng = np.random.default_rng(7)
    new = lambda n: rng.integers(0, 2**32, n).astype(np.uint32)
    original, passage = new(200), new(20)
    sets = [original] + [np.concatenate([rng.permutation(original)[:130], rng.permutation(passage)[:15], new(50)]) for _ in range(120)]
    sets.append(np.concatenate([sets[-1][:-5], new(5)]))  # the only similar pair
    elements = spark.createDataFrame([(i, np.unique(x).tobytes()) for i, x in enumerate(sets)], "id long, elements binary")
    led = N.compared(N.with_leaders(spark.range(len(sets)).selectExpr("0 AS key", "id")), elements)
    none = spark.createDataFrame([], "node long, component long")
    pairs = [tuple(r) for r in N.unsettled(led, none, 0.8, str(tmp_path)).collect()]
    assert (120, 121) in pairs and len(pairs) < len(sets)


def test_coordinates_agree_as_often_as_weights_overlap():
    rng = np.random.default_rng(2)
    x = rng.integers(0, 2**63, 300).astype(np.uint64)
    y = np.concatenate([x[:250], rng.integers(0, 2**63, 20).astype(np.uint64), x[:30]])  # 30 weigh double
    x = np.concatenate([x, x[:10]])
    both = N.occurrences(np.concatenate([x, y]), np.array([0, 310, 610]))
    signature = N.signatures(both, np.array([0, 310, 610]), 4000)
    assert abs((signature[0] == signature[1]).mean() - 260 / 360) < 0.03


def test_components_of_a_path(spark, tmp_path):
    edges = spark.range(40).selectExpr("id AS a", "id + 1 AS b").unionAll(spark.createDataFrame([(90, 80), (5, 5)], "a long, b long"))
    got = {r.node: r.component for r in connected_components(edges, str(tmp_path)).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {90: 80}


def test_no_rows(odd_docs):
    assert N.near_duplicates(odd_docs.limit(0)).count() == 0


def test_shuffle_files_are_freed_after_the_leaders(spark, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(N, "free_shuffle_files", lambda _: written.append({p.name for p in (tmp_path / "near_dedup").iterdir()}))
    docs = spark.createDataFrame([(1, "one two three four five six"), (2, "one two three four five six")], "doc_id long, text string")
    N.near_duplicates(docs, work_dir=str(tmp_path))
    assert len(written) == 1 and "with-leaders" in written[0] and "rest" not in written[0]

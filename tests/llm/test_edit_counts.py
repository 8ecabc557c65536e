"""Counts after edits against encoding the edited text whole."""

import random

from cohortspark.llm import byte_bpe as B
from cohortspark.llm import edit_counts as E
from cohortspark.llm.queries import BYTE_BPE_PATTERN, byte_bpe_ranks
from odd_texts import ODD_TEXTS


def test_counts_match_full_encoding(spark):
    import tiktoken

    ranks = byte_bpe_ranks()
    reference = tiktoken.Encoding("own", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=B.read_ranks(ranks), special_tokens={})
    rng = random.Random(7)
    rows, want = [], []
    # made up for this test: edits that join words, add white space, cross ends, and delete all
    for i, text in enumerate([*ODD_TEXTS, *["some words, and it's a text that goes on\nfor two lines " * 5] * 30]):
        now, edits = text or "", []
        for _ in range(i % 5):
            a = rng.randint(0, len(now) + 3)
            b = a + rng.choice([0, 0, 1, 2, 7, 40, 10_000])
            new = rng.choice(["", " ", "x", "  ", "new words ", "\n", "'s", " é", None])
            edits.append((a, b, new))
            now = now[:a] + (new or "") + now[b:]
        rows.append((i, text, edits if i % 7 else (edits or None)))
        want.append((i, now, len(reference.encode_ordinary(text or "")), len(reference.encode_ordinary(now))))
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,end:int,new:string>>")
    trees = E.token_trees(docs, ranks, BYTE_BPE_PATTERN, edits_col="edits")
    got = E.edit_trees(trees, ranks, BYTE_BPE_PATTERN).collect()
    assert [(r.id, r.text, r.n_before, r.n_tokens) for r in sorted(got)] == want
    long = next(r for r in got if r.id == len(ODD_TEXTS) + 2)
    assert 0 < long.n_encoded


def test_edits_stay_local(spark):
    """Edits in one place, and texts with odd white space, encode a few words each time."""
    words = "plain words go on and on " * 800
    # made up for this test: every edit puts a few words in at the same place
    put_in = [(5000, 5000, "more new words ")] * 200
    rows = [(1, words.strip(), put_in), (2, words, put_in[:1]), (3, "two  spaces\n and a line end\n" + words, put_in[:1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,end:int,new:string>>")
    ranks = byte_bpe_ranks()
    got = {r.id: r for r in E.edit_trees(E.token_trees(docs, ranks, BYTE_BPE_PATTERN, edits_col="edits"), ranks, BYTE_BPE_PATTERN).collect()}
    assert got[1].n_encoded <= 200 * 50
    assert got[2].n_encoded <= 50 and got[3].n_encoded <= 50
    again = E.token_trees(spark.createDataFrame([(i, r.text) for i, r in got.items()], "doc_id long, text string"), ranks, BYTE_BPE_PATTERN)
    assert {r.id: (r.leaves, r.n_tokens) for r in again.collect()} == {i: (r.leaves, r.n_tokens) for i, r in got.items()}

"""Byte-pair ids against a reference encoder, and the exact way back."""

import tracemalloc

import numpy as np
import pytest
from cohortspark.llm import byte_bpe as B
from cohortspark.llm.queries import BYTE_BPE_PATTERN


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    with open(f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken", "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def reference(ranks):
    import tiktoken
    return tiktoken.Encoding("own", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=B.read_ranks(ranks), special_tokens={})


def test_ids_and_round_trip(odd_docs, ranks, reference):
    coded = B.encode_texts(odd_docs, ranks, BYTE_BPE_PATTERN)
    got = {r.doc_id: r for r in B.decode_tokens(coded, ranks, BYTE_BPE_PATTERN).collect()}
    for r in odd_docs.collect():
        assert np.frombuffer(got[r.doc_id].token_ids, "<u4").tolist() == reference.encode_ordinary(r.text or ""), r.text
        assert got[r.doc_id].decoded == (r.text or "").encode()


def test_matrix_and_heap_agree(ranks, monkeypatch):
    own = B.coder(ranks, BYTE_BPE_PATTERN)
    rng = np.random.default_rng(5)
    words = [bytes(rng.choice(list(b"ab etahin"), n)) for n in rng.integers(2, 90, 400)]
    matrix = own.pre_tokens(words)
    monkeypatch.setattr(B, "LONG_BYTES", 1)
    assert own.pre_tokens(words) == matrix


def test_no_rows(odd_docs, ranks):
    assert B.encode_texts(odd_docs.limit(0), ranks, BYTE_BPE_PATTERN).count() == 0


def test_merging_many_words_takes_little_memory():
    ranks = {bytes([b]): b for b in range(256)} | {bytes([a, b]): 256 + 26 * (a - 97) + b - 97 for a in range(97, 123) for b in range(97, 123)}
    random = np.random.default_rng(2)
    words = [w.tobytes() for w in random.integers(97, 123, (100_000, 10), dtype=np.uint8)]  # made up for the test
    own = B.BytePairCoder(ranks, ".")
    tracemalloc.start()
    own.pre_tokens(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25_000_000

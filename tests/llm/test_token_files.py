"""Token files against the tokenizer library and plain counting."""

import numpy as np
import pytest
from cohortspark.llm import token_files as TF


@pytest.fixture(scope="module")
def tokenizer_json(tokenizer_dir):
    with open(f"{tokenizer_dir}/word_bpe_49k.json", encoding="utf-8") as f:
        return f.read()


def test_round_trip_matches_library(spark, odd_docs, tokenizer_json, tmp_path):
    from tokenizers import Tokenizer

    tok = Tokenizer.from_str(tokenizer_json)
    tok.encode_special_tokens = True
    out = f"file://{tmp_path}/new"
    manifest = TF.write_token_files(odd_docs.repartition(3), tokenizer_json, out, end_id=2)
    got = {r.doc_id: r for r in TF.read_token_files(spark, out).collect()}
    start = 0
    for r in odd_docs.orderBy("doc_id").collect():
        want = tok.encode(r.text or "", add_special_tokens=False).ids + [2]
        mine = got[r.doc_id]
        assert np.frombuffer(mine.token_ids, "<u4").tolist() == want, r.text
        assert (mine.start, mine.n_tokens) == (start, len(want))
        start += len(want)
    assert sum(r.tokens for r in manifest.collect()) == start


def test_no_documents(spark, odd_docs, tokenizer_json, tmp_path):
    out = f"{tmp_path}/none"
    assert TF.write_token_files(odd_docs.limit(0), tokenizer_json, out, end_id=2).count() == 0
    assert TF.read_token_files(spark, out).count() == 0


def test_files_need_a_mounted_folder():
    with pytest.raises(ValueError):
        TF.mounted("hdfs://name/folder")


def test_rows_without_an_id_come_last(spark, tokenizer_json, tmp_path):
    docs = spark.createDataFrame([(None, "no id"), (7, "seven"), (-3, None), (None, "")], "doc_id long, text string")
    out = f"{tmp_path}/no-ids"
    TF.write_token_files(docs, tokenizer_json, out, end_id=2)
    got = sorted(TF.read_token_files(spark, out).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [-3, 7, None, None]
    assert sum(r.n_tokens for r in got) == got[-1].start + got[-1].n_tokens

"""Exact groups against a dictionary of texts."""

import hashlib

import pytest
from cohortspark.llm import exact_dedup as D
from odd_texts import ODD_TEXTS


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("table_bytes", [D.TABLE_BYTES, 2000])  # the small table overflows and spills
def test_groups_match_brute_force(spark, odd_docs, table_bytes):
    groups = {}
    for i, t in enumerate(ODD_TEXTS):
        groups.setdefault(lowered(t), []).append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    got = D.exact_groups(odd_docs.repartition(3), table_bytes=table_bytes).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want


def test_one_group_of_many_copies(spark, monkeypatch):
    monkeypatch.setattr(D, "MEMBERS", 7)
    docs = spark.range(500).selectExpr("id AS doc_id", "IF(id % 3 = 0, CAST(id AS string), 'Same') AS text")
    got = D.exact_groups(docs).where("group_size > 1").groupBy("keep_id", "group_size").count().collect()
    assert [tuple(r) for r in got] == [(499, 333, 333)]


def test_no_rows(odd_docs):
    assert D.exact_groups(odd_docs.limit(0)).count() == 0


def test_hashes_that_clash_keep_texts_apart():
    table = D.ContentTable()
    assert [table.entry(t, 1) for t in (b"a", b"b", b"a", b"c", b"b")] == [0, 1, 0, 2, 1]

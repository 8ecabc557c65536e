"""Prefix tries against tries built from whole rebuilt conversations."""

import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortspark.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, product string, part int"


def expected(rows, base_id, head_turns):
    own = defaultdict(list)
    for c, turn, role, text, *_ in sorted(
            (r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        own[c].append((role or "", text or ""))
    rebuilt = {c: tuple(own.get(base_id(c), [])[:head_turns(c)] + turns[head_turns(c):]) for c, turns in own.items()}
    members = defaultdict(list)
    for c, turns in sorted(rebuilt.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    below = {run: [other for other in members if other[:len(run)] == run] for run in members}
    out = []
    for run, own_members in members.items():
        children = [x for x in below[run] if len(x) == len(run) + 1]
        ends = ",".join(str(c) for c in own_members if len(rebuilt[c]) == len(run))
        out.append((own_members[0], len(run), members[run[:-1]][0] if run else None, len(own_members), len(children),
                    sum(len(below[x]) == 1 for x in below[run]),
                    sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below[run] if x),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


def invented_conversations():
    """Made-up chat turns: shared openings, copies, one long conversation, ties and missing cells."""
    rows = []
    for c in range(60):
        for t in range((c * 7) % 6 + 1):
            same = t < c % 4
            rows.append((c, t, "user" if t % 2 == 0 else "assistant", f"ä{t}" if same else f"{c % 9} says {t}", "x", 1))
    rows += [(77, t, "user", "again", "x", 2) for t in range(500)] + [(79, t, "user", "again", "x", 2) for t in range(320)]
    rows += [(80, None, "user", "b", None, None), (80, None, "user", "a", None, None), (80, 1, None, None, None, None), (80, 1, "", "", None, None),
             (81, 3, "user", "b", None, None), (81, 3, "user", "b", None, None), (None, 1, "user", "no conversation", None, None)]
    return rows


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[:2])


@pytest.mark.parametrize("modulus", [2**31 - 1, 23])
def test_rebuilt_conversations(spark, modulus):
    # 23 is so small that fingerprints clash, and other multipliers are tried
    rows = invented_conversations() if modulus > 23 else invented_conversations()[:60]
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    head = F.crc32(F.col("conv_id").cast("string")) % 9
    trie = prefix_trie(df, F.col("conv_id") - F.col("conv_id") % 5, head, modulus=modulus)
    assert found(trie) == expected(rows, lambda c: c - c % 5, lambda c: zlib.crc32(str(c).encode()) % 9)


def test_long_conversation_over_many_tasks(spark):
    rows = invented_conversations()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        trie = prefix_trie(spark.createDataFrame(rows, SCHEMA))
        assert found(trie) == expected(rows, lambda c: c, lambda c: 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_empty_table_has_no_nodes(spark):
    assert found(prefix_trie(spark.createDataFrame([], SCHEMA))) == []

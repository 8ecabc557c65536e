"""Ranks, normal scores and adjusted p-values: values, and plans that stay cheap."""

import contextlib
import io
import re
from statistics import NormalDist

import pandas as pd
import pytest

from cohortspark.operators.ranking import bh_adjust, rank_normalise, value_positions

JIT_LIMIT = 8000  # bytes; the JVM interprets longer methods


def test_normal_scores_with_ties_and_nulls(spark):
    values = [0.5, 2.0, 2.0, None, -1.0] + [float(i) for i in range(10, 400)]
    df = spark.createDataFrame([("a", v) for v in values], "g string, v double")
    got = {r["v"]: r["z"] for r in rank_normalise(df, ["g"], "v", "z").collect()}
    known = sorted(v for v in values if v is not None)
    assert got[None] is None
    for v in set(known):
        rank = known.index(v) + (known.count(v) + 1) / 2
        assert got[v] == pytest.approx(NormalDist().inv_cdf((rank - 0.375) / (len(known) + 0.25)), abs=1e-9)


def test_positions_across_buckets(spark):
    values = [i * 7919 % 1000 // 3 for i in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    ordered = sorted(values)
    for r in value_positions(df, [], "v").collect():
        assert (r["_lo"], r["_hi"]) == (ordered.index(r["v"]) + 1, ordered.index(r["v"]) + values.count(r["v"]))
        assert r["_n"] == 1000


def test_generated_methods_are_short_enough_to_compile(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "g string, v double")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        with contextlib.redirect_stdout(io.StringIO()) as said:
            rank_normalise(df, ["g"], "v", "z").explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", said.getvalue())]
    assert sizes and max(sizes) <= JIT_LIMIT


def test_adjustment_computes_its_table_once(spark):
    rows = [("a", 0.01), ("b", 0.04), ("c", None), ("d", 0.03), ("e", 0.8)]
    df = spark.createDataFrame(rows, "f string, p double")
    fitted = df.groupBy("f").applyInPandas(lambda pdf: pd.DataFrame(pdf), df.schema)
    out = bh_adjust(fitted, "p")
    q = {r["f"]: r["q"] for r in out.collect()}
    assert q["c"] is None
    assert [q[f] for f in "adbe"] == pytest.approx([0.04, 0.16 / 3, 0.16 / 3, 0.8])
    with contextlib.redirect_stdout(io.StringIO()) as said:
        bh_adjust(fitted, "p").explain()
    assert said.getvalue().count("FlatMapGroupsInPandas") == 1

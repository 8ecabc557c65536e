"""Bootstrap intervals against plain sums over every person and replicate."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.operators import metrics as MT

REPS = 40


def drawn(spark, ids, seed=42):
    """Weights by Spark's own hash of seed, person and replicate."""
    h = F.xxhash64(F.lit(seed), "eid", "rep")
    rows = spark.createDataFrame([(i,) for i in sorted(set(ids))], "eid long").select(
        "eid", F.explode(F.sequence(F.lit(0), F.lit(REPS - 1))).alias("rep")).select("eid", "rep", F.pmod(h, F.lit(1 << 52)).alias("h")).collect()
    return {(r.eid, r.rep): sum(r.h / 2**52 >= p for p in MT.POISSON1_CDF) for r in rows}


def copies_rows(df):
    """Whether the plan makes a row for each person and replicate."""
    return re.search(r"\bexplode\(", df._jdf.queryExecution().optimizedPlan().toString()) is not None


@pytest.mark.parametrize("parts", [1, 5])
def test_auc(spark, parts):
    random = np.random.default_rng(1)
    # few scores: ties run over several blocks of people
    people = [(int(i), float(s), bool(c)) for i, s, c in zip(random.integers(-9, 2000, 2500), random.integers(0, 4, 2500), random.random(2500) < 0.1)]
    people += [(5000, None, True), (5001, float("nan"), False), (5002, float("nan"), True)]
    df = spark.createDataFrame(people, "eid long, score double, is_case boolean")
    found = MT._resampled_auc(df, "score", "is_case", "eid", REPS, 42, parts)
    assert not copies_rows(found)
    weight = drawn(spark, [p[0] for p in people])
    score = np.array([-1 if s is None else 9 if np.isnan(s) else s for _, s, _ in people])
    case = np.array([c for *_, c in people])
    above = np.sign(score[case][:, None] - score[~case]) / 2 + 0.5
    got = {r.rep: r.auc for r in found.collect()}
    assert len(got) == REPS
    for rep, auc in got.items():
        w = np.array([weight[i, rep] for i, *_ in people], float)
        assert auc == pytest.approx(w[case] @ above @ w[~case] / (w[case].sum() * w[~case].sum()), abs=1e-12)


def test_means(spark):
    random = np.random.default_rng(2)
    people = [(i, [float(v) for v in row]) for i, row in enumerate(random.normal(size=(300, 3)))]
    found = MT.bootstrap_means(spark.createDataFrame(people, "eid long, v array<double>"), "v", "eid", REPS)
    assert not copies_rows(found)
    weight, values = drawn(spark, range(300)), np.array([v for _, v in people])
    got = {(r.place, r.rep): r["mean"] for r in found.collect()}
    assert len(got) == 3 * REPS
    for (place, rep), mean in got.items():
        w = np.array([weight[i, rep] for i in range(300)], float)
        assert mean == pytest.approx(w @ values[:, place] / w.sum(), abs=1e-12)

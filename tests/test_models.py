"""Per-group least squares, logistic regression and ranks against NumPy and
pandas on random groups made up for the test: one group holds most rows,
values tie, and some are null."""

import math

import numpy as np
import pandas as pd

from cohortspark.operators.logistic import logistic_by_group
from cohortspark.operators.ranking import average_rank


def _groups(seed=11):
    rng = np.random.default_rng(seed)
    rows = []
    for g, n in (("hot", 2000), ("a", 60), ("b", 25)):
        x1 = rng.normal(size=n)
        x2 = rng.integers(0, 2, size=n).astype(float)
        y = 0.5 + 1.5 * x1 - 0.7 * x2 + rng.normal(size=n)
        yb = (rng.random(n) < 1 / (1 + np.exp(-(-0.3 + 0.8 * x1 + 0.5 * x2)))).astype(float)
        rows += [(g, float(a), float(b), float(c), float(d)) for a, b, c, d in zip(x1, x2, y, yb)]
    return pd.DataFrame(rows, columns=["g", "x1", "x2", "y", "yb"])


def _irls(X, y):
    b = np.zeros(X.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ b))
        w = p * (1 - p)
        step = np.linalg.solve(X.T @ (X * w[:, None]), X.T @ (y - p))
        b += step
        if np.max(np.abs(step)) < 1e-12:
            break
    p = 1 / (1 + np.exp(-X @ b))
    cov = np.linalg.inv(X.T @ (X * (p * (1 - p))[:, None]))
    return b, np.sqrt(np.diag(cov))


def test_logistic_matches_newton(spark):
    pdf = _groups(5)
    out = {r["g"]: r for r in logistic_by_group(spark.createDataFrame(pdf), ["g"], "yb",
                                                ["x1", "x2"]).collect()}
    for g, part in pdf.groupby("g"):
        X = np.column_stack([np.ones(len(part)), part["x1"], part["x2"]])
        b, se = _irls(X, part["yb"].to_numpy())
        assert out[g]["status"] == "ok"
        assert math.isclose(out[g]["x1_est"], b[1], rel_tol=1e-6, abs_tol=1e-8)
        assert math.isclose(out[g]["x2_se"], se[2], rel_tol=1e-6)


def test_average_rank_matches_pandas(spark):
    rng = np.random.default_rng(2)
    rows = []
    for g, n in (("hot", 3000), ("a", 40), ("b", 3)):
        vals = rng.integers(0, 50, size=n).astype(float)
        rows += [(g, None if i % 17 == 0 else float(v), i) for i, v in enumerate(vals)]
    pdf = pd.DataFrame(rows, columns=["g", "v", "i"])
    df = spark.createDataFrame(rows, "g string, v double, i int")
    got = average_rank(df, ["g"], "v", buckets=4).toPandas().set_index(["g", "i"])["rank"]
    want = pdf.assign(r=pdf.groupby("g")["v"].rank(method="average")).set_index(["g", "i"])["r"]
    joined = pd.concat([got.rename("got"), want.rename("want")], axis=1)
    assert len(joined) == len(pdf)
    assert ((joined["got"].isna() & joined["want"].isna())
            | np.isclose(joined["got"], joined["want"])).all()

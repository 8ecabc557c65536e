"""Maximum-likelihood logistic regression for many groups at once.

Iteratively reweighted least squares: each Newton step is one grouped
aggregate of weighted cross-products (map-side combined, one small row per
group and task) and a solve per group on the driver, where the table is
groups x terms — model-sized.  The rows are written once to the checkpoint
folder so every iteration re-reads files instead of recomputing lineage.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.frames import attach

from cohortspark import storage
from cohortspark.functions import distributions as D

MAX_ITER = 25
TOL = 1e-8
MAX_ABS_BETA = 30.0
#: A fit separates the classes when a term has less than this share of the
#: information that it has in a model without effects.
LEAST_INFORMATION = 1e-4


def _separated(cov: np.ndarray, flat: np.ndarray, share: float) -> bool:
    """``flat``: the information at coefficients of 0, where every weight is
    1/4; ``share``: of events among the rows."""
    without_effects = 1 / np.diag(np.linalg.inv(flat)) * 4 * share * (1 - share)
    return bool(np.any(1 / np.diag(cov) < LEAST_INFORMATION * without_effects))


def _sums(rows: DataFrame, by: list[str], xs: list[str]) -> DataFrame:
    """Per group: log-likelihood, X'WX and X'(y - mu) at the current eta."""
    mu = 1 / (1 + F.exp(-F.col("_eta")))
    w = mu * (1 - mu)
    r = F.col("_y") - mu
    ll = F.when(F.col("_y") == 1, -F.log1p(F.exp(-F.col("_eta")))) \
          .otherwise(-F.log1p(F.exp(F.col("_eta"))))
    cols = ["_one"] + xs
    aggs = [F.count(F.lit(1)).alias("_n"), F.sum(ll).alias("_ll"),
            F.sum(F.col("_y")).alias("_ny")]
    for i, a in enumerate(cols):
        aggs.append(F.sum(F.col(a) * r).alias(f"_g{i}"))
        for j in range(i, len(cols)):
            aggs.append(F.sum(w * F.col(a) * F.col(cols[j])).alias(f"_h{i}_{j}"))
    return rows.groupBy(*by).agg(*aggs)


def logistic_by_group(df: DataFrame, by: list[str], y: str, xs: list[str],
                      work_dir: str | None = None) -> DataFrame:
    """Logistic regression of 0/1 ``y`` on an intercept and ``xs`` per group.

    Returns one row per group: ``n``, ``n_events``, and per term
    ``<x>_est``, ``<x>_se``, ``<x>_p`` (Wald) plus ``intercept_est`` and
    ``status`` ('ok', or 'failed' for non-convergence or separation).
    Rows with nulls must be removed by the caller.
    """
    spark = df.sparkSession
    by = list(by) if by else []
    key = by if by else ["_all"]
    base = df.select(*[F.col(b) for b in by], F.col(y).cast("double").alias("_y"),
                     *[F.col(x).cast("double").alias(x) for x in xs])
    if not by:
        base = base.withColumn("_all", F.lit(1))
    tag = hashlib.md5(repr((by, y, xs)).encode()).hexdigest()[:12]
    path = work_dir or storage.job_dir(spark, f"logistic_{tag}")
    rows = storage.write_table(base.withColumn("_one", F.lit(1.0)), f"{path}/rows")
    p = len(xs) + 1
    groups = {}
    betas = None
    for it in range(MAX_ITER + 1):
        if betas is None:
            cur = rows.withColumn("_eta", F.lit(0.0))
        else:
            coef = spark.createDataFrame(
                [tuple(k) + tuple(float(v) for v in b) for k, b in betas.items()],
                key + [f"_b{i}" for i in range(p)])
            eta = F.col("_b0")
            for i, x in enumerate(xs, start=1):
                eta = eta + F.col(f"_b{i}") * F.col(x)
            # coefficients: one row per group; adaptive execution broadcasts
            # them after measuring their size
            cur = rows.join(coef, key).withColumn("_eta", eta)
        stats = _sums(cur, key, xs).collect()
        new = {}
        done = True
        for r in stats:
            k = tuple(r[c] for c in key)
            g = groups.setdefault(k, {"ll": None, "status": "ok", "beta": np.zeros(p)})
            if g["status"] == "failed" and betas is not None:
                new[k] = g["beta"]
                continue
            H = np.empty((p, p))
            for i in range(p):
                for j in range(i, p):
                    H[i, j] = H[j, i] = r[f"_h{i}_{j}"]
            grad = np.array([r[f"_g{i}"] for i in range(p)], float)
            g["n"], g["ny"], g["H"] = int(r["_n"]), float(r["_ny"]), H
            g.setdefault("flat", H)
            ll = float(r["_ll"])
            if g["ll"] is not None and abs(ll - g["ll"]) <= TOL * (abs(ll) + TOL):
                g["converged"] = True
                new[k] = g["beta"]
                g["ll"] = ll
                continue
            g["ll"] = ll
            try:
                step = np.linalg.solve(H, grad)
            except np.linalg.LinAlgError:
                g["status"] = "failed"
                new[k] = g["beta"]
                continue
            g["beta"] = g["beta"] + step
            if not np.all(np.isfinite(g["beta"])) or np.any(np.abs(g["beta"]) > MAX_ABS_BETA):
                g["status"] = "failed"
            done = False
            new[k] = g["beta"]
        betas = new
        if done:
            break
    out = []
    for k, g in groups.items():
        rec = list(k) + [g.get("n"), int(g.get("ny", 0))]
        ok = g["status"] == "ok" and g.get("converged", False)
        cov = None
        if ok:
            try:
                cov = np.linalg.inv(g["H"])
            except np.linalg.LinAlgError:
                ok = False
        if ok and (np.any(np.diag(cov) <= 0) or _separated(cov, g["flat"], g["ny"] / g["n"])):
            ok = False
        rec.append(float(g["beta"][0]) if ok else None)
        for i in range(1, p):
            if ok:
                b, se = float(g["beta"][i]), float(math.sqrt(cov[i, i]))
                rec += [b, se, float(D.norm_two_sided_p(b / se))]
            else:
                rec += [None, None, None]
        rec.append("ok" if ok else "failed")
        out.append(tuple(rec))
    fields = [f for f in df.select(*by).schema.fields] if by else []
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields]
                       + ["_all int"] * (0 if by else 1)
                       + ["n long", "n_events long", "intercept_est double"]
                       + [f"{x}_{s} double" for x in xs for s in ("est", "se", "p")]
                       + ["status string"])
    res = spark.createDataFrame(out, schema)
    return res.drop("_all") if not by else res


def predict(df: DataFrame, fit: DataFrame, xs: list[str], by: list[str] | None = None,
            out: str = "score") -> DataFrame:
    """Fitted probabilities of a :func:`logistic_by_group` fit."""
    by = list(by or [])
    coef = fit.select(*by, "intercept_est", *[F.col(f"{x}_est") for x in xs])
    eta = F.col("intercept_est")
    for x in xs:
        eta = eta + F.col(f"{x}_est") * F.col(x)
    j = df.join(coef, by) if by else attach(df, coef)
    return j.withColumn(out, 1 / (1 + F.exp(-eta))).drop("intercept_est",
                                                          *[f"{x}_est" for x in xs])

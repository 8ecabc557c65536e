"""Multi-signal fine-mapping from summary statistics: a sum of single
effects fitted to z-scores and the locus LD matrix, and colocalisation of
the resulting signals.

One locus window and trait is one ``applyInPandas`` group: its rows are the
tested variants of the window and the LD pairs among them, so a group is
bounded by the window, not by the size of the data.  The fit itself is a
few matrix-vector products per iteration (NumPy).  Pairing the signals of
two traits and summing their Bayes factors is ordinary Spark work.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.operators import gwas as G

# Number of single effects, credible-set coverage and minimum purity (the
# smallest absolute correlation within a set) of a reported signal.
MAX_SIGNALS = 10
COVERAGE = 0.95
MIN_PURITY = 0.5
MAX_ITER = 100
TOL = 1e-4
# Grid of prior effect variances (z scale) searched for each effect.
PRIOR_VAR_GRID = np.concatenate([[0.0], np.logspace(-2, 4, 121)])


# Shrinkage of the LD matrix toward the identity, (1 - s) R + s I.
LD_SHRINK = 0.01


def regularise_ld(R: np.ndarray, shrink: float = LD_SHRINK) -> np.ndarray:
    """A correlation matrix the fit can use: pairwise LD with absent pairs
    set to 0 is often not positive semi-definite, which makes the residual
    updates diverge.  Negative eigenvalues are clipped to 0, the result is
    rescaled to a unit diagonal and shrunk toward the identity."""
    w, V = np.linalg.eigh((R + R.T) / 2)
    P = (V * np.clip(w, 0.0, None)) @ V.T
    d = np.sqrt(np.clip(np.diag(P), 1e-12, None))
    P = P / np.outer(d, d)
    return (1.0 - shrink) * P + shrink * np.eye(len(R))


def _lbf(b: np.ndarray, v: float) -> np.ndarray:
    """Log Bayes factor of each variant for one effect with prior variance
    ``v``, given residual z-scores ``b`` (standard error 1)."""
    if v <= 0:
        return np.zeros_like(b)
    return -0.5 * math.log1p(v) + 0.5 * b * b * v / (1.0 + v)


def _lse(x: np.ndarray) -> float:
    m = float(np.max(x))
    return m + math.log(float(np.sum(np.exp(x - m))))


def sum_of_single_effects(z: np.ndarray, R: np.ndarray, n_effects: int = MAX_SIGNALS,
                          max_iter: int = MAX_ITER, tol: float = TOL) -> dict:
    """Iterative Bayesian stepwise selection on z-scores with LD matrix R
    (residual variance 1, equal prior weights).  Each effect's prior
    variance maximises its marginal likelihood over a grid (0 removes the
    effect).  Returns per effect the inclusion probabilities ``alpha``,
    variant log Bayes factors ``lbf``, the prior variance and the effect's
    log Bayes factor."""
    p = len(z)
    L = min(n_effects, p)
    logpi = -math.log(p)
    alpha = np.full((L, p), 1.0 / p)
    mu = np.zeros((L, p))
    lbf = np.zeros((L, p))
    V = np.zeros(L)
    lbf_model = np.zeros(L)
    fitted = R @ (alpha * mu).sum(axis=0)
    for _ in range(max_iter):
        old = alpha.copy()
        for l in range(L):
            own = R @ (alpha[l] * mu[l])
            resid = z - (fitted - own)
            scores = [(_lse(logpi + _lbf(resid, v)), v) for v in PRIOR_VAR_GRID]
            best, v = max(scores, key=lambda t: t[0])
            V[l], lbf_model[l] = v, best
            lbf[l] = _lbf(resid, v)
            w = logpi + lbf[l]
            alpha[l] = np.exp(w - _lse(w))
            mu[l] = (v / (1.0 + v)) * resid
            fitted = fitted - own + R @ (alpha[l] * mu[l])
        if np.max(np.abs(alpha - old)) < tol:
            break
    return {"alpha": alpha, "lbf": lbf, "prior_var": V, "lbf_model": lbf_model}


def signals(fit: dict, R: np.ndarray, coverage: float = COVERAGE,
            min_purity: float = MIN_PURITY) -> list[dict]:
    """Credible sets of the fitted effects: per effect the smallest set of
    variants by decreasing inclusion probability whose total reaches
    ``coverage``; effects with prior variance 0, purity below
    ``min_purity`` or a set equal to an earlier one are dropped."""
    out, seen = [], set()
    order = np.argsort(-fit["lbf_model"], kind="stable")
    for l in order:
        if fit["prior_var"][l] <= 0:
            continue
        a = fit["alpha"][l]
        idx = np.argsort(-a, kind="stable")
        k = int(np.searchsorted(np.cumsum(a[idx]), coverage) + 1)
        cs = tuple(sorted(idx[:min(k, len(idx))].tolist()))
        sub = np.abs(R[np.ix_(cs, cs)])
        purity = float(sub.min()) if len(cs) > 1 else 1.0
        if purity < min_purity or cs in seen:
            continue
        seen.add(cs)
        out.append({"effect": int(l), "cs": set(cs), "purity": purity})
    return out


def susie_schema(key: list[T.StructField]) -> T.StructType:
    return T.StructType(list(key) + [
        T.StructField("signal", T.IntegerType()), T.StructField("variant_id", T.StringType()),
        T.StructField("alpha", T.DoubleType()), T.StructField("lbf", T.DoubleType()),
        T.StructField("in_cs", T.BooleanType()), T.StructField("purity", T.DoubleType()),
        T.StructField("prior_var", T.DoubleType()), T.StructField("signal_lbf", T.DoubleType())])


def susie_by_group(variants: DataFrame, pairs: DataFrame, key: list[str]) -> DataFrame:
    """Signals per ``key`` group.

    ``variants``: key, variant_id, z.  ``pairs``: key, snp1, snp2, r (LD
    between variants of the group; a pair absent counts as r = 0).  One
    output row per group, kept signal and variant of the group, with the
    variant's inclusion probability and log Bayes factor in that signal
    and whether it is in the signal's credible set."""
    key_fields = [f for f in variants.schema.fields if f.name in key]
    v = variants.select(*key, F.lit("v").alias("_kind"), "variant_id",
                        F.col("z").cast("double").alias("z"),
                        F.lit(None).cast("string").alias("snp2"),
                        F.lit(None).cast("double").alias("r"))
    p = pairs.select(*key, F.lit("p").alias("_kind"), F.col("snp1").alias("variant_id"),
                     F.lit(None).cast("double").alias("z"), "snp2",
                     F.col("r").cast("double").alias("r"))
    schema = susie_schema(key_fields)
    names = schema.fieldNames()

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        vs = pdf[pdf["_kind"] == "v"].drop_duplicates("variant_id").sort_values("variant_id")
        if vs.empty:
            return pd.DataFrame(columns=names)
        ids = vs["variant_id"].tolist()
        pos = {s: i for i, s in enumerate(ids)}
        R = np.eye(len(ids))
        ps = pdf[pdf["_kind"] == "p"]
        for a, b, r in zip(ps["variant_id"], ps["snp2"], ps["r"]):
            i, j = pos.get(a), pos.get(b)
            if i is not None and j is not None and i != j:
                R[i, j] = R[j, i] = r
        z = vs["z"].to_numpy(dtype=float)
        R = regularise_ld(R)
        res = sum_of_single_effects(z, R)
        rows = []
        head = [pdf[k].iloc[0] for k in key]
        for s, sig in enumerate(signals(res, R), start=1):
            l = sig["effect"]
            for j, vid in enumerate(ids):
                rows.append(head + [s, vid, float(res["alpha"][l, j]), float(res["lbf"][l, j]),
                                    j in sig["cs"], sig["purity"], float(res["prior_var"][l]),
                                    float(res["lbf_model"][l])])
        return pd.DataFrame(rows, columns=names)

    return v.unionByName(p).groupBy(*key).applyInPandas(fit, schema)


def coloc_signal_pairs(a: DataFrame, b: DataFrame, key: list[str]) -> DataFrame:
    """Colocalisation posteriors for every pair of a signal of ``a`` and a
    signal of ``b`` in the same ``key`` region, from the variant log Bayes
    factors of each signal over their shared variants."""
    x = a.select(*key, F.col("signal").alias("signal_a"), "variant_id", F.col("lbf").alias("l1"))
    y = b.select(*key, "trait_b", F.col("signal").alias("signal_b"), "variant_id",
                 F.col("lbf").alias("l2"))
    j = x.join(y, key + ["variant_id"]).withColumn("l12", F.col("l1") + F.col("l2"))
    by = key + ["trait_b", "signal_a", "signal_b"]
    s = G.log_sum_exp(j, by, {"ls1": "l1", "ls2": "l2", "ls12": "l12"})
    h = G.coloc_posteriors(F.col("ls1"), F.col("ls2"), F.col("ls12"))
    return s.select(*by, "n_snps", *[v.alias(k) for k, v in h.items()])


# Configuration search: at most this many causal variants, prior effect
# standard deviation on the standardised scale (times sqrt(n) on the z
# scale), search iterations, and the posterior mass of configurations
# reported per locus.
MAX_CAUSAL = 5
PRIOR_SD = 0.05
SEARCH_ITER = 100
REPORT_MASS = 0.999


def config_log_bf(z: np.ndarray, R: np.ndarray, cfg: tuple, tau2: float) -> float:
    """Log Bayes factor of causal configuration ``cfg`` (variant indices):
    z_c ~ N(0, R_cc + tau2 R_cc R_cc) against z_c ~ N(0, R_cc)."""
    if not cfg:
        return 0.0
    idx = list(cfg)
    Rc = R[np.ix_(idx, idx)]
    zc = z[idx]
    alt = Rc + tau2 * Rc @ Rc
    s1, ld1 = np.linalg.slogdet(alt)
    s0, ld0 = np.linalg.slogdet(Rc)
    if s1 <= 0 or s0 <= 0:
        return float("-inf")
    q1 = zc @ np.linalg.solve(alt, zc)
    q0 = zc @ np.linalg.solve(Rc, zc)
    return 0.5 * (ld0 - ld1) + 0.5 * (q0 - q1)


def config_search(z: np.ndarray, R: np.ndarray, tau2: float, max_causal: int = MAX_CAUSAL,
                  iterations: int = SEARCH_ITER, seed: int = 42) -> dict:
    """Shotgun stochastic search over causal configurations: from the
    current configuration, score every neighbour (remove, swap or add one
    variant), remember all scored configurations and move to a neighbour
    drawn by posterior.  Prior: each variant causal with probability 1/p,
    configurations of more than ``max_causal`` variants excluded.
    Returns configuration -> (log BF, log prior)."""
    p = len(z)
    rng = np.random.default_rng(seed)
    lp_in, lp_out = math.log(1.0 / p), math.log1p(-1.0 / p) if p > 1 else 0.0
    seen: dict = {}

    def score(cfg):
        if cfg not in seen:
            k = len(cfg)
            seen[cfg] = (config_log_bf(z, R, cfg, tau2), k * lp_in + (p - k) * lp_out)
        return seen[cfg]

    current = ()
    score(current)
    for _ in range(iterations):
        cur = set(current)
        nbrs = [tuple(sorted(cur - {i})) for i in current]
        nbrs += [tuple(sorted((cur - {i}) | {j})) for i in current for j in range(p) if j not in cur]
        if len(current) < max_causal:
            nbrs += [tuple(sorted(cur | {j})) for j in range(p) if j not in cur]
        if not nbrs:
            break
        lw = np.array([sum(score(c)) for c in nbrs])
        w = np.exp(lw - lw.max())
        current = nbrs[int(rng.choice(len(nbrs), p=w / w.sum()))]
    return seen


def config_schema(key: list[T.StructField]) -> T.StructType:
    return T.StructType(list(key) + [
        T.StructField("rank", T.IntegerType()),
        T.StructField("configuration", T.ArrayType(T.StringType())),
        T.StructField("k", T.IntegerType()), T.StructField("log10bf", T.DoubleType()),
        T.StructField("posterior", T.DoubleType())])


def configurations_by_group(variants: DataFrame, pairs: DataFrame, key: list[str],
                            report_mass: float = REPORT_MASS) -> DataFrame:
    """Ranked causal configurations per ``key`` group from ``variants``
    (key, variant_id, z, n) and LD ``pairs`` (key, snp1, snp2, r): the
    configurations covering ``report_mass`` of the posterior over all
    configurations the search scored, best first."""
    key_fields = [f for f in variants.schema.fields if f.name in key]
    v = variants.select(*key, F.lit("v").alias("_kind"), "variant_id",
                        F.col("z").cast("double").alias("z"), F.col("n").cast("double").alias("n"),
                        F.lit(None).cast("string").alias("snp2"),
                        F.lit(None).cast("double").alias("r"))
    p = pairs.select(*key, F.lit("p").alias("_kind"), F.col("snp1").alias("variant_id"),
                     F.lit(None).cast("double").alias("z"), F.lit(None).cast("double").alias("n"),
                     "snp2", F.col("r").cast("double").alias("r"))
    schema = config_schema(key_fields)
    names = schema.fieldNames()

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        vs = pdf[pdf["_kind"] == "v"].drop_duplicates("variant_id").sort_values("variant_id")
        if vs.empty:
            return pd.DataFrame(columns=names)
        ids = vs["variant_id"].tolist()
        pos = {s: i for i, s in enumerate(ids)}
        R = np.eye(len(ids))
        ps = pdf[pdf["_kind"] == "p"]
        for a, b, r in zip(ps["variant_id"], ps["snp2"], ps["r"]):
            i, j = pos.get(a), pos.get(b)
            if i is not None and j is not None and i != j:
                R[i, j] = R[j, i] = r
        R = regularise_ld(R)
        n = float(np.nanmedian(vs["n"].to_numpy(dtype=float)))
        tau2 = (n if math.isfinite(n) and n > 0 else 1.0) * PRIOR_SD ** 2
        seen = config_search(vs["z"].to_numpy(dtype=float), R, tau2)
        cfgs = sorted(seen.items(), key=lambda kv: (-(kv[1][0] + kv[1][1]), kv[0]))
        lw = np.array([bf + pr for _, (bf, pr) in cfgs])
        post = np.exp(lw - lw.max())
        post /= post.sum()
        head = [pdf[k].iloc[0] for k in key]
        rows, total = [], 0.0
        for rank, ((cfg, (bf, _)), pp) in enumerate(zip(cfgs, post), start=1):
            rows.append(head + [rank, [ids[i] for i in cfg], len(cfg), bf / math.log(10),
                                float(pp)])
            total += pp
            if total >= report_mass:
                break
        return pd.DataFrame(rows, columns=names)

    return v.unionByName(p).groupBy(*key).applyInPandas(fit, schema)

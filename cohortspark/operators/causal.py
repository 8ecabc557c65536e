"""Mendelian randomisation: allele harmonising, instruments and estimators.

All trait pairs run together: the harmonised table ``h`` carries
``exposure, outcome, variant_id, bx, sx, by, sy`` and every estimator groups
by the pair.  Closed-form estimators (Wald, inverse-variance weighted,
Egger, leave-one-out) are weighted sums per pair; the bootstrap estimators
(weighted median and mode) run per pair on its instruments, which are a
handful of independent variants.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.functions import pvalues as PV
from cohortspark.operators import gwas as G

PAIR = ["exposure", "outcome"]


def harmonise(exposure_rows: DataFrame, outcome_rows: DataFrame, on: list[str]) -> DataFrame:
    """Join exposure and outcome rows on ``on`` and align the outcome to the
    exposure's effect allele (allele1): same order copies, swapped order
    negates the outcome beta and flips its frequency, anything else drops.
    Allele letters compare case-insensitively (forward strand assumed).

    Both inputs carry ``trait, allele0, allele1, beta, se, a1freq`` and the
    ``on`` columns; the result has ``exposure, outcome, bx, sx, by, sy, eaf_x,
    eaf_y, swapped`` plus the exposure's other columns.
    """
    x = exposure_rows.select(*on, F.col("trait").alias("exposure"),
                             F.upper("allele0").alias("_xa0"), F.upper("allele1").alias("_xa1"),
                             F.col("beta").alias("bx"), F.col("se").alias("sx"),
                             F.col("a1freq").alias("eaf_x"),
                             *[c for c in exposure_rows.columns
                               if c not in set(on) | {"trait", "allele0", "allele1", "beta",
                                                      "se", "a1freq"}])
    y = outcome_rows.select(*on, F.col("trait").alias("outcome"),
                            F.upper("allele0").alias("_ya0"), F.upper("allele1").alias("_ya1"),
                            F.col("beta").alias("_by"), F.col("se").alias("sy"),
                            F.col("a1freq").alias("_eafy"))
    j = x.join(y, on).where(F.col("exposure") != F.col("outcome"))
    same = (F.col("_xa0") == F.col("_ya0")) & (F.col("_xa1") == F.col("_ya1"))
    swap = (F.col("_xa0") == F.col("_ya1")) & (F.col("_xa1") == F.col("_ya0"))
    j = j.where(same | swap).withColumn("swapped", ~same)
    return j.withColumn("by", F.when(F.col("swapped"), -F.col("_by")).otherwise(F.col("_by"))) \
            .withColumn("eaf_y", F.when(F.col("swapped"), 1 - F.col("_eafy"))
                        .otherwise(F.col("_eafy"))) \
            .drop("_xa0", "_xa1", "_ya0", "_ya1", "_by", "_eafy")


def tested(variant_stats: DataFrame) -> DataFrame:
    """Distinct rows with an estimate and standard error."""
    return variant_stats.where(F.col("beta").isNotNull() & F.col("se").isNotNull()).distinct()


def instruments(variant_stats: DataFrame, ld_pairs: DataFrame,
                threshold: float = G.SUGGESTIVE_LOG10P) -> DataFrame:
    """Clumped instruments per exposure trait: rows with beta and SE and
    -log10 p >= ``threshold``, greedily clumped per chromosome."""
    cands = tested(variant_stats).where(F.col("log10p") >= threshold)
    idx = G.clump(cands.select("trait", "chrom", "variant_id", "genpos", "log10p").distinct(),
                  ld_pairs)
    return cands.join(idx.select("trait", "variant_id"), ["trait", "variant_id"], "left_semi")


def harmonised_instruments(variant_stats: DataFrame, ld_pairs: DataFrame) -> DataFrame:
    """Every ordered trait pair's instruments joined to the outcome on
    variant_id and aligned to the exposure's effect allele."""
    inst = instruments(variant_stats, ld_pairs)
    return harmonise(inst, tested(variant_stats), ["variant_id"])


def _ivw_sums(h: DataFrame) -> DataFrame:
    w = 1 / (F.col("sy") * F.col("sy"))
    return h.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n_snp"),
        F.sum(w * F.col("bx") * F.col("by")).alias("_sxy"),
        F.sum(w * F.col("bx") * F.col("bx")).alias("_sxx"),
        F.sum(w * F.col("by") * F.col("by")).alias("_syy"))


def _ivw_from_sums(sxy, sxx, syy, k):
    b = F.try_divide(sxy, sxx)
    q = syy - 2 * b * sxy + b * b * sxx
    sigma = F.sqrt(F.try_divide(F.greatest(q, F.lit(0.0)), (k - 1).cast("double")))
    se = F.try_divide(F.greatest(F.lit(1.0), F.coalesce(sigma, F.lit(1.0))), F.sqrt(sxx))
    return b, se, q


def wald(h: DataFrame) -> DataFrame:
    """Ratio estimate per instrument: by/bx with SE sy/|bx|, normal p."""
    b = F.col("by") / F.col("bx")
    se = F.col("sy") / F.abs("bx")
    out = h.select(*PAIR, "variant_id", b.alias("b"), se.alias("se"))
    return out.withColumn("p", PV.norm_p(F.col("b") / F.col("se")))


def ivw(h: DataFrame) -> DataFrame:
    """Inverse-variance weighted estimate per pair with Cochran's Q; the SE
    uses max(1, sigma) with sigma^2 = Q/(k - 1)."""
    s = _ivw_sums(h)
    b, se, q = _ivw_from_sums(F.col("_sxy"), F.col("_sxx"), F.col("_syy"), F.col("n_snp"))
    out = s.select(*PAIR, "n_snp", b.alias("b"), se.alias("se"), q.alias("q_stat"))
    return out.withColumn("p", PV.norm_p(F.col("b") / F.col("se")))


def main_estimates(h: DataFrame) -> DataFrame:
    """Wald for a pair with one instrument, else inverse-variance weighted."""
    iv = ivw(h)
    wd = wald(h).join(iv.select(*PAIR, "n_snp"), PAIR).where(F.col("n_snp") == 1)
    one = wd.select(*PAIR, F.lit("wald").alias("method"), "n_snp", "b", "se", "p")
    many = iv.where(F.col("n_snp") > 1).select(*PAIR, F.lit("ivw").alias("method"), "n_snp",
                                               "b", "se", "p")
    return one.unionByName(many)


def egger(h: DataFrame) -> DataFrame:
    """MR-Egger per pair with at least 3 instruments: weighted regression of
    by on bx with intercept, oriented so bx > 0; the SE uses the same floor
    on sigma and t with k - 2 degrees of freedom.  One row for the slope
    (method 'egger') and one for the intercept ('egger_intercept')."""
    sgn = F.when(F.col("bx") < 0, -1.0).otherwise(1.0)
    x = F.col("bx") * sgn
    y = F.col("by") * sgn
    w = 1 / (F.col("sy") * F.col("sy"))
    s = h.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("k"), F.sum(w).alias("sw"), F.sum(w * x).alias("sx"),
        F.sum(w * y).alias("sy_"), F.sum(w * x * x).alias("sxx"), F.sum(w * x * y).alias("sxy"),
        F.sum(w * y * y).alias("syy")).where(F.col("k") >= 3)
    det = F.col("sw") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = (F.col("sw") * F.col("sxy") - F.col("sx") * F.col("sy_")) / det
    icpt = (F.col("sy_") - slope * F.col("sx")) / F.col("sw")
    # weighted residual sum of squares from the sums
    rss = (F.col("syy") - 2 * icpt * F.col("sy_") - 2 * slope * F.col("sxy")
           + icpt * icpt * F.col("sw") + 2 * icpt * slope * F.col("sx")
           + slope * slope * F.col("sxx"))
    sigma = F.sqrt(F.greatest(rss, F.lit(0.0)) / (F.col("k") - 2))
    fl = F.greatest(F.lit(1.0), sigma)
    se_slope = fl * F.sqrt(F.col("sw") / det)
    se_icpt = fl * F.sqrt(F.col("sxx") / det)
    e = s.select(*PAIR, "k", slope.alias("b1"), se_slope.alias("s1"), icpt.alias("b0"),
                 se_icpt.alias("s0"), rss.alias("q"))
    rows = e.select(*PAIR, "k", "q", F.explode(F.array(
        F.struct(F.lit("egger").alias("method"), F.col("b1").alias("b"), F.col("s1").alias("se")),
        F.struct(F.lit("egger_intercept").alias("method"), F.col("b0").alias("b"),
                 F.col("s0").alias("se")))).alias("_e"))
    rows = rows.select(*PAIR, "_e.method", F.lit(None).cast("string").alias("variant_id"),
                       "_e.b", "_e.se", F.col("q").alias("q_stat"), "k")
    return rows.withColumn("p", PV.t_p(F.col("b") / F.col("se"), F.col("k") - 2)).drop("k")


def leave_one_out(h: DataFrame) -> DataFrame:
    """IVW without each instrument in turn (pairs with at least 3): pair
    totals minus the row's own contribution."""
    w = 1 / (F.col("sy") * F.col("sy"))
    s = _ivw_sums(h).where(F.col("n_snp") >= 3)
    j = h.join(s, PAIR)
    sxy = F.col("_sxy") - w * F.col("bx") * F.col("by")
    sxx = F.col("_sxx") - w * F.col("bx") * F.col("bx")
    syy = F.col("_syy") - w * F.col("by") * F.col("by")
    b, se, q = _ivw_from_sums(sxy, sxx, syy, F.col("n_snp") - 1)
    out = j.select(*PAIR, F.lit("loo").alias("method"), "variant_id", b.alias("b"),
                   se.alias("se"), q.alias("q_stat"))
    return out.withColumn("p", PV.norm_p(F.col("b") / F.col("se")))


def all_estimates(h: DataFrame) -> DataFrame:
    """Wald rows per variant, IVW, Egger slope and intercept, leave-one-out."""
    wd = wald(h).select(*PAIR, F.lit("wald").alias("method"), "variant_id", "b", "se", "p",
                        F.lit(None).cast("double").alias("q_stat"))
    iv = ivw(h).select(*PAIR, F.lit("ivw").alias("method"),
                       F.lit(None).cast("string").alias("variant_id"), "b", "se", "p", "q_stat")
    return wd.unionByName(iv).unionByName(egger(h)).unionByName(leave_one_out(h)) \
        .select(*PAIR, "method", "variant_id", "b", "se", "p", "q_stat")


def _seed(*parts) -> int:
    return int(hashlib.md5("|".join(map(str, parts)).encode()).hexdigest()[:8], 16)


def weighted_median_value(b: np.ndarray, w: np.ndarray) -> float:
    """Interpolated weighted median: where the running normalised weight
    minus half the own weight crosses 0.5."""
    o = np.argsort(b, kind="mergesort")
    b, w = b[o], w[o] / w.sum()
    cum = np.cumsum(w) - 0.5 * w
    below = np.nonzero(cum < 0.5)[0]
    if below.size == 0:
        return float(b[0])
    i = int(below.max())
    if i + 1 >= b.size:
        return float(b[-1])
    return float(b[i] + (b[i + 1] - b[i]) * (0.5 - cum[i]) / (cum[i + 1] - cum[i]))


def _second_order_var(bx, sx, by, sy):
    return sy ** 2 / bx ** 2 + by ** 2 * sx ** 2 / bx ** 4


def _mad(x: np.ndarray) -> float:
    return float(1.4826 * np.median(np.abs(x - np.median(x))))


def weighted_mode_value(b: np.ndarray, w: np.ndarray, points: int = 512) -> float:
    """Highest point of the weighted normal kernel density of ``b``,
    bandwidth 0.9 * min(sd, mad) * k^(-1/5): the best point of a grid over
    range +/- 3h, moved to where the density's slope is 0."""
    w = w / w.sum()
    k = b.size
    sd = float(np.std(b, ddof=1))
    s = min(sd, _mad(b))
    h = max(1e-8, 0.9 * (s if s > 0 else sd) / k ** 0.2)
    grid = np.linspace(b.min() - 3 * h, b.max() + 3 * h, points)
    dens = np.zeros(points)
    for bi, wi in zip(b, w):
        dens += wi * np.exp(-0.5 * ((grid - bi) / h) ** 2)
    top = int(np.argmax(dens))
    low, high = grid[max(top - 1, 0)], grid[min(top + 1, points - 1)]
    for _ in range(60):
        mid = (low + high) / 2
        rising = np.sum(w * (b - mid) * np.exp(-0.5 * ((mid - b) / h) ** 2)) > 0
        low, high = (mid, high) if rising else (low, mid)
    return float((low + high) / 2)


ROBUST_SCHEMA = T.StructType([
    T.StructField("exposure", T.StringType()), T.StructField("outcome", T.StringType()),
    T.StructField("n_snp", T.LongType()), T.StructField("b", T.DoubleType()),
    T.StructField("se", T.DoubleType())])


def _robust(kind: str, draws: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        bx, sx = pdf["bx"].to_numpy(float), pdf["sx"].to_numpy(float)
        by, sy = pdf["by"].to_numpy(float), pdf["sy"].to_numpy(float)
        ex, out = pdf["exposure"].iloc[0], pdf["outcome"].iloc[0]
        k = bx.size
        if k < 3:
            return pd.DataFrame(columns=ROBUST_SCHEMA.fieldNames())
        ratio = by / bx
        w = 1.0 / _second_order_var(bx, sx, by, sy)
        rng = np.random.default_rng(_seed(kind, ex, out))
        if kind == "median":
            est = weighted_median_value(ratio, w)
            boots = np.empty(draws)
            for d in range(draws):
                bxd = rng.normal(bx, sx)
                byd = rng.normal(by, sy)
                boots[d] = weighted_median_value(byd / bxd, w)
            se = float(np.std(boots, ddof=1))
        else:
            est = weighted_mode_value(ratio, w)
            sr = np.sqrt(_second_order_var(bx, sx, by, sy))
            boots = np.empty(draws)
            for d in range(draws):
                boots[d] = weighted_mode_value(rng.normal(ratio, sr), w)
            se = _mad(boots)
        return pd.DataFrame([(ex, out, k, est, se)], columns=ROBUST_SCHEMA.fieldNames())
    return fit


def weighted_median(h: DataFrame, draws: int = 1000) -> DataFrame:
    """Weighted median estimate per pair (k >= 3) with a parametric
    bootstrap SE; draws are seeded by the pair, so reruns agree."""
    return h.select(*PAIR, "bx", "sx", "by", "sy").groupBy(*PAIR) \
        .applyInPandas(_robust("median", draws), ROBUST_SCHEMA)


def weighted_mode(h: DataFrame, draws: int = 1000) -> DataFrame:
    """Weighted mode estimate per pair (k >= 3) with a parametric bootstrap
    SE (median absolute deviation of the draws)."""
    return h.select(*PAIR, "bx", "sx", "by", "sy").groupBy(*PAIR) \
        .applyInPandas(_robust("mode", draws), ROBUST_SCHEMA)


# Residual variance of the logistic liability scale (pi^2 / 3).
LOGIT_RESIDUAL_VARIANCE = math.pi ** 2 / 3


def liability_correlation(rows: DataFrame, lor: str, af: str, ncase: float, ncontrol: float,
                          prevalence: float, eps: float = 1e-15, tol: float = 1e-12) -> DataFrame:
    """Variant-trait correlation on the liability scale of a binary trait.

    The allele frequency ``af`` is the sample frequency of a study with
    ``ncase`` cases and ``ncontrol`` controls.  Solving the 2x2 table of
    allele by status that has that frequency, case share and odds ratio
    exp(lor) (a quadratic in the case-allele cell; the root with all cells
    non-negative is kept) gives the allele frequency in cases and in
    controls; mixing them by ``prevalence`` gives the population frequency
    p.  Then v = lor^2 p (1 - p) and r = sign(lor) sqrt(v / (v + pi^2/3)).
    Adds ``case_af``, ``control_af``, ``population_af`` and ``r``; null
    where lor or af is null or no root is valid."""
    prop = ncase / (ncase + ncontrol)
    o = F.exp(F.col(lor))
    f = F.col(af)
    a = o - 1
    b = (f + prop) * (1 - o) - 1
    c = o * f * prop
    d = b * b - 4 * a * c
    sd = F.sqrt(F.greatest(d, F.lit(0.0)))
    lin = -c / b
    z1 = F.when(F.abs(a) < eps, lin).otherwise((-b - sd) / (2 * a))
    z2 = F.when(F.abs(a) < eps, lin).otherwise((-b + sd) / (2 * a))

    def valid(z):
        return (z >= -tol) & (prop - z >= -tol) & (f - z >= -tol) & (1 + z - f - prop >= -tol)
    z = F.when(valid(z1), z1).when(valid(z2), z2)
    case_af = z / prop
    control_af = (f - z) / (1 - prop)
    pop = control_af * (1 - prevalence) + case_af * prevalence
    vg = F.col(lor) * F.col(lor) * pop * (1 - pop)
    r = F.signum(F.col(lor)) * F.sqrt(vg / (vg + LOGIT_RESIDUAL_VARIANCE))
    return rows.withColumn("case_af", case_af).withColumn("control_af", control_af) \
        .withColumn("population_af", pop).withColumn("r", r)

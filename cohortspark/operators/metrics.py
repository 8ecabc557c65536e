"""Classification metrics: ROC and precision-recall areas, threshold
metrics, bootstrap intervals and covariate balance.

Curves need running totals over scores in order.  :func:`running_totals`
computes them per group without a single-task sort: distinct scores are cut
into range buckets at approximate quantiles, totals run within a bucket and
are shifted by the sums of lower buckets (the same scheme as the ranks in
:mod:`cohortspark.operators.ranking`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.frames import attach

DEFAULT_BUCKETS = 32


def running_totals(df: DataFrame, by: list[str], order: str, cols: list[str],
                   descending: bool = False, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """For distinct ``order`` values per group (one row each, ``cols``
    already summed per value), add ``cum_<c>``: the sum of ``c`` over values
    at or before this one in the chosen direction."""
    by = list(by)
    key = F.col(order) if not descending else -F.col(order)
    d = df.withColumn("_k", key)
    probs = [i / buckets for i in range(1, buckets)]
    cuts = d.groupBy(*by).agg(F.percentile_approx("_k", probs, 1000).alias("_cuts"))
    d = d.join(cuts, by) if by else attach(d, cuts)
    d = d.withColumn("_b", F.size(F.filter("_cuts", lambda c: c < F.col("_k")))).drop("_cuts")
    wb = Window.partitionBy(*by, "_b").orderBy("_k").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    for c in cols:
        d = d.withColumn(f"_in_{c}", F.sum(c).over(wb))
    sizes = d.groupBy(*by, "_b").agg(*[F.sum(c).alias(f"_bs_{c}") for c in cols])
    wo = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    for c in cols:
        sizes = sizes.withColumn(f"_off_{c}", F.coalesce(F.sum(f"_bs_{c}").over(wo), F.lit(0)))
    d = d.join(sizes, by + ["_b"])
    for c in cols:
        d = d.withColumn(f"cum_{c}", F.col(f"_in_{c}") + F.col(f"_off_{c}"))
    return d.drop("_k", "_b", *[f"_in_{c}" for c in cols], *[f"_bs_{c}" for c in cols],
                  *[f"_off_{c}" for c in cols])


def _per_score(df: DataFrame, by: list[str], score: str, label: str,
               weight: Column | None = None) -> DataFrame:
    w = weight if weight is not None else F.lit(1.0)
    return df.groupBy(*by, score).agg(
        F.sum(F.when(F.col(label), w).otherwise(0.0)).alias("pos"),
        F.sum(F.when(~F.col(label), w).otherwise(0.0)).alias("neg"))


def auc(df: DataFrame, by: list[str], score: str, label: str,
        weight: Column | None = None) -> DataFrame:
    """ROC AUC per group: chance a case scores above a control, ties 1/2,
    from running control totals below each distinct score."""
    s = _per_score(df, by, score, label, weight)
    r = running_totals(s, by, score, ["neg"])
    below = F.col("cum_neg") - F.col("neg")
    g = r.groupBy(*by).agg(
        F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("_u"),
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    return g.withColumn("auc", F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                                      F.col("_u") / (F.col("n_pos") * F.col("n_neg")))).drop("_u")


def roc_pr(df: DataFrame, score: str, label: str) -> DataFrame:
    """One row: n, cases, ROC AUC, step-wise average precision and the
    trapezoid area under precision-recall from (recall 0, precision 1)."""
    s = _per_score(df, [], score, label)
    r = running_totals(s, [], score, ["pos", "neg"], descending=True)
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    tp0, fp0 = tp - F.col("pos"), fp - F.col("neg")
    prec = tp / (tp + fp)
    prec0 = F.when(tp0 + fp0 > 0, tp0 / (tp0 + fp0)).otherwise(F.lit(1.0))
    a = r.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    r = attach(r, a)
    # recall is undefined (and the areas null) when the set has no cases
    has_pos = F.col("_P") > 0
    rec = F.when(has_pos, tp / F.col("_P"))
    rec0 = F.when(has_pos, tp0 / F.col("_P"))
    ap = r.agg(F.sum((rec - rec0) * prec).alias("ap_step"),
               F.sum((rec - rec0) * (prec + prec0) / 2).alias("ap_trapezoid"))
    au = auc(df, [], score, label).select(
        (F.col("n_pos") + F.col("n_neg")).cast("long").alias("n"),
        F.col("n_pos").cast("long").alias("n_cases"), F.col("auc").alias("roc_auc"))
    return attach(au, ap)


def score_metrics(df: DataFrame, by: list[str], score: str, label: str) -> DataFrame:
    """Metrics of many scored sets in one pass, one row per ``by``: ROC AUC,
    step-wise average precision, and accuracy, balanced accuracy, precision,
    recall and F1 when scores from 0.5 up count as cases.  Null where a set
    lacks the class that a metric needs."""
    r = running_totals(_per_score(df, by, score, label), by, score, ["pos", "neg"], descending=True)
    hit = F.col(score) >= 0.5
    g = r.groupBy(*by).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("neg") * (F.col("cum_pos") - 0.5 * F.col("pos"))).alias("u"),
        F.sum(F.col("pos") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("a"),
        F.sum(F.when(hit, F.col("pos")).otherwise(0.0)).alias("tp"), F.sum(F.when(hit, F.col("neg")).otherwise(0.0)).alias("fp"))
    recall, precision = F.try_divide("tp", "P"), F.try_divide(F.col("tp"), F.col("tp") + F.col("fp"))
    return g.select(
        *by, F.try_divide(F.col("u"), F.col("P") * F.col("N")).alias("roc_auc"), F.try_divide("a", "P").alias("average_precision"),
        ((F.col("tp") + F.col("N") - F.col("fp")) / (F.col("P") + F.col("N"))).alias("accuracy"),
        ((recall + F.try_divide(F.col("N") - F.col("fp"), F.col("N"))) / 2).alias("balanced_accuracy"), precision.alias("precision"),
        recall.alias("recall"), F.try_divide(2 * precision * recall, precision + recall).alias("f1"))


def threshold_metrics(df: DataFrame, score: str, label: str, steps: int = 100) -> DataFrame:
    """Confusion counts and metrics at thresholds k/steps (k = 0..steps),
    predicting positive when score >= threshold; plus the Brier score.

    Rows are counted once into the highest threshold they pass, then
    accumulated over the steps + 1 thresholds."""
    k0 = F.floor(F.col(score) * steps).cast("int")
    k = F.when((k0 + 1) / F.lit(float(steps)) <= F.col(score), k0 + 1) \
         .when(k0 / F.lit(float(steps)) > F.col(score), k0 - 1).otherwise(k0)
    k = F.least(F.greatest(k, F.lit(-1)), F.lit(steps))
    c = df.groupBy(k.alias("t")).agg(F.count_if(F.col(label)).alias("pos"),
                                     F.count_if(~F.col(label)).alias("neg"))
    grid = df.sparkSession.range(-1, steps + 1).select(F.col("id").cast("int").alias("t"))
    tot = df.agg(F.count_if(F.col(label)).alias("P"), F.count_if(~F.col(label)).alias("N"),
                 F.avg((F.col(score) - F.col(label).cast("double")) ** 2).alias("brier"))
    # steps + 2 rows: a single small window accumulates from the top
    wd = Window.orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding,
                                                       Window.currentRow)
    j = grid.join(F.broadcast(c), "t", "left").fillna(0, ["pos", "neg"])
    j = j.select("t", F.sum("pos").over(wd).alias("tp"), F.sum("neg").over(wd).alias("fp"))
    j = attach(j.where(F.col("t") >= 0), tot)
    tp, fp = F.col("tp"), F.col("fp")
    fn, tn = F.col("P") - tp, F.col("N") - fp
    recall = F.when(F.col("P") > 0, tp / F.col("P"))
    spec = F.when(F.col("N") > 0, tn / F.col("N"))
    precision = F.when(tp + fp > 0, tp / (tp + fp))
    f1 = F.when(precision.isNotNull() & recall.isNotNull() & ((precision + recall) > 0),
                2 * precision * recall / (precision + recall))
    return j.select(F.round(F.col("t") / F.lit(float(steps)), 2).alias("threshold"),
                    tp.cast("long").alias("tp"), fp.cast("long").alias("fp"),
                    tn.cast("long").alias("tn"), fn.cast("long").alias("fn"),
                    ((tp + tn) / (F.col("P") + F.col("N"))).alias("accuracy"),
                    ((recall + spec) / 2).alias("balanced_accuracy"),
                    precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
                    "brier")


# Cumulative Poisson(1) probabilities P(X <= k), k = 0..9, for drawing
# bootstrap weights from a uniform.
POISSON1_CDF = [0.36787944117144233, 0.7357588823428847, 0.9196986029286058,
                0.9810118431238462, 0.9963401531726563, 0.9994058151824183,
                0.9999167588507297, 0.9999897508033253, 0.9999988747974072,
                0.9999998981278376]


def resample_key(seed: int, key: Column) -> Column:
    """Hash of ``key`` from which :func:`poisson_weights` draws."""
    return F.xxhash64(F.lit(seed), key)


def poisson_weights(keys: np.ndarray, reps: int) -> np.ndarray:
    """Deterministic Poisson(1) bootstrap weights, one row for each of the
    ``resample_key`` hashes and one column per replicate: the hash goes on over
    the replicate's number, as ``xxhash64`` would with one more column, and gives
    a uniform for the Poisson inverse CDF."""
    one, two, three, five = (np.uint64(p) for p in (
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))
    h = (keys.astype(np.int64).view(np.uint64) + five + np.uint64(4))[:, None] ^ (np.arange(reps, dtype=np.uint64) * one)
    h = (h << np.uint64(23) | h >> np.uint64(41)) * two + three
    h ^= h >> np.uint64(33)
    h *= two
    h ^= h >> np.uint64(29)
    h *= three
    h ^= h >> np.uint64(32)
    h &= np.uint64((1 << 52) - 1)
    return np.searchsorted(POISSON1_CDF, h * 2.0**-52, side="right").astype(float)


#: People whose weights in all replicates are held at once.
RESAMPLED_ROWS = 1000


def bootstrap_means(df: DataFrame, values: str, key: str, reps: int = 1000, seed: int = 42) -> DataFrame:
    """Weighted means of each place of the array column ``values`` over
    Poisson-weighted resamples: ``place`` (from 0), ``rep``, ``mean``.

    Each task multiplies its rows by their weights in all replicates and hands
    on sums only, so no row is copied for a replicate."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, weight = 0.0, np.zeros(reps)
        for batch in batches:
            for i in range(0, len(batch), RESAMPLED_ROWS):
                some = batch.iloc[i:i + RESAMPLED_ROWS]
                w = poisson_weights(some["k"].to_numpy(), reps)
                total = total + w.T @ np.stack(some["v"].to_numpy())
                weight += w.sum(axis=0)
        if weight.any():
            yield pd.DataFrame({"rep": range(reps), "total": list(total), "weight": weight})

    rows = df.select(resample_key(seed, F.col(key)).alias("k"), F.col(values).alias("v"))
    found = rows.mapInPandas(sums, "rep int, total array<double>, weight double")
    return found.select("rep", "weight", F.posexplode("total").alias("place", "total")).groupBy("place", "rep").agg(
        F.try_divide(F.sum("total"), F.sum("weight")).alias("mean"))


def _resampled_auc(df: DataFrame, score: str, label: str, key: str, reps: int, seed: int, parts: int) -> DataFrame:
    """``rep`` and ``auc`` of each resample that has both classes.

    Rows are sorted by score over all tasks.  A task adds up its own pairs of a
    case above a control for all replicates; pairs with controls of lower tasks
    follow from the tasks' weights."""

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = last = None
        # weights below the last score, of its own cases and controls, and of all cases
        below, case, control, cases, u = np.zeros((5, reps))
        for batch in batches:
            for i in range(0, len(batch), RESAMPLED_ROWS):
                some = batch.iloc[i:i + RESAMPLED_ROWS]
                w, is_case = poisson_weights(some["k"].to_numpy(), reps), some["c"].to_numpy(bool)[:, None]
                scores, starts = np.unique(some["s"].to_numpy(), return_index=True)
                own_cases, own_controls = (np.add.reduceat(w * of, starts) for of in (is_case, ~is_case))
                first = scores[0] if first is None else first
                if last is not None and np.array_equal(scores[:1], [last], equal_nan=True):
                    own_cases[0] += case
                    own_controls[0] += control
                else:
                    u += case * (below + control / 2)
                    cases, below = cases + case, below + control
                lower = below + np.cumsum(own_controls, axis=0) - own_controls
                u += (own_cases[:-1] * (lower[:-1] + own_controls[:-1] / 2)).sum(axis=0)
                cases = cases + own_cases[:-1].sum(axis=0)
                last, below, case, control = scores[-1], lower[-1], own_cases[-1], own_controls[-1]
        if last is not None:
            yield pd.DataFrame({"first": first, "rep": range(reps), "pos": cases + case, "neg": below + control,
                                "u": u + case * (below + control / 2)})

    # a missing score counts as the lowest
    rows = df.select(F.coalesce(F.col(score).cast("double"), F.lit(float("-inf"))).alias("s"), F.col(label).alias("c"),
                     resample_key(seed, F.col(key)).alias("k")).where("c IS NOT NULL")
    found = rows.repartitionByRange(parts, "s").sortWithinPartitions("s").mapInPandas(
        pairs, "first double, rep int, pos double, neg double, u double")
    lower = Window.partitionBy("rep").orderBy(F.asc_nulls_last("first")).rowsBetween(Window.unboundedPreceding, -1)  # pandas gives NaN as null
    found = found.withColumn("u", F.col("u") + F.col("pos") * F.coalesce(F.sum("neg").over(lower), F.lit(0.0)))
    return found.groupBy("rep").agg(F.sum("u").alias("u"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg")).where(
        "pos > 0 AND neg > 0").select("rep", (F.col("u") / (F.col("pos") * F.col("neg"))).alias("auc"))


def bootstrap_auc(df: DataFrame, score: str, label: str, key: str, reps: int = 1000,
                  seed: int = 42, parts: int = 2 * DEFAULT_BUCKETS) -> DataFrame:
    """Percentile 95% interval of the AUC over Poisson-weighted resamples
    (skipping one-class resamples) and the exact full-data AUC.

    Every person appears in every replicate with a hashed weight, so the
    work is rows x replicates; what moves is the rows once, and one row for
    each replicate and task."""
    full = auc(df, [], score, label).select("auc")
    a = _resampled_auc(df, score, label, key, reps, seed, parts)
    # one row per kept replicate
    w = Window.orderBy("auc")
    a = a.withColumn("_i", F.row_number().over(w) - 1).withColumn(
        "_m", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))))
    lo = F.floor(F.col("_m") * 0.025)
    hi = F.floor(F.col("_m") * 0.975)
    b = a.agg(F.max(F.when(F.col("_i") == lo, F.col("auc"))).alias("lower"),
              F.max(F.when(F.col("_i") == hi, F.col("auc"))).alias("upper"),
              F.count(F.lit(1)).alias("n_kept"))
    return attach(full, b)


def balance(df: DataFrame, covariates: list[str], treat: str) -> DataFrame:
    """Standardised mean difference (over the cases' SD), variance ratio and
    the mean and maximum gaps between the groups' empirical CDFs."""
    long = df.select(treat, F.explode(F.array(*[
        F.struct(F.lit(c).alias("covariate"), F.col(c).cast("double").alias("x"))
        for c in covariates])).alias("_e")).select(treat, "_e.covariate", "_e.x") \
        .where(F.col("x").isNotNull())
    t = F.col(treat)
    m = long.groupBy("covariate").agg(
        F.avg(F.when(t, F.col("x"))).alias("mean_case"),
        F.avg(F.when(~t, F.col("x"))).alias("mean_control"),
        F.stddev_samp(F.when(t, F.col("x"))).alias("_sd1"),
        F.var_samp(F.when(t, F.col("x"))).alias("_v1"),
        F.var_samp(F.when(~t, F.col("x"))).alias("_v0"),
        F.count_if(t).alias("_n1"), F.count_if(~t).alias("_n0"))
    per = long.groupBy("covariate", "x").agg(F.count_if(t).cast("double").alias("c1"),
                                             F.count_if(~t).cast("double").alias("c0"))
    r = running_totals(per, ["covariate"], "x", ["c1", "c0"])
    r = r.join(m.select("covariate", "_n1", "_n0"), "covariate")
    gap = F.abs(F.try_divide(F.col("cum_c1"), F.col("_n1"))
                - F.try_divide(F.col("cum_c0"), F.col("_n0")))
    e = r.groupBy("covariate").agg(F.avg(gap).alias("ecdf_mean"), F.max(gap).alias("ecdf_max"))
    out = m.join(e, "covariate")
    return out.select("covariate", "mean_case", "mean_control",
                      F.when(F.col("_sd1") > 0, (F.col("mean_case") - F.col("mean_control"))
                             / F.col("_sd1")).alias("smd"),
                      F.when(F.col("_v0") > 0, F.col("_v1") / F.col("_v0")).alias("var_ratio"),
                      "ecdf_mean", "ecdf_max")

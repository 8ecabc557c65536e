"""Average ranks, Blom scores and Benjamini-Hochberg adjustment.

Ranks are computed without sorting a whole group in one task: equal values
are first collapsed to (value, multiplicity) by a partial aggregate, then
each group is cut into range buckets at approximate quantiles, ranks are
taken within a bucket and shifted by the sizes of the lower buckets.  A
group holding a large share of all rows (one protein, analyte or trait)
therefore spreads over many tasks, and heavy ties cost one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.frames import attach, cuts_below
from cohortspark.functions.normal import with_blom

DEFAULT_BUCKETS = 32


def value_positions(df: DataFrame, by: list[str], value: str,
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Distinct ``(by, value)`` with the 1-based positions ``_lo``..``_hi``
    its copies occupy in the group's ascending order, and the group's
    non-null count ``_n``.  Nulls are ignored."""
    by = list(by)
    vals = df.where(F.col(value).isNotNull())
    dist = vals.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_m"))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = vals.groupBy(*by).agg(F.percentile_approx(value, probs, 1000).alias("_cuts"))
    # the cuts and the bucket sizes are a few rows per group: broadcast, they
    # leave a group's values spread over tasks
    dist = dist.join(F.broadcast(cuts), by, "inner") if by else attach(dist, cuts)
    dist = dist.withColumn("_b", cuts_below("_cuts", len(probs), value)).drop("_cuts")
    sizes = dist.groupBy(*by, "_b").agg(F.sum("_m").alias("_bm"))
    wg = Window.partitionBy(*by)
    wo = wg.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*by, "_b", F.coalesce(F.sum("_bm").over(wo), F.lit(0)).alias("_off"),
                         F.sum("_bm").over(wg).alias("_n"))
    wb = Window.partitionBy(*by, "_b").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    dist = dist.withColumn("_cum", F.sum("_m").over(wb))
    return dist.join(F.broadcast(sizes), by + ["_b"], "inner").select(
        *by, value,
        (F.col("_off") + F.col("_cum") - F.col("_m") + 1).alias("_lo"),
        (F.col("_off") + F.col("_cum")).alias("_hi"),
        F.col("_n"),
    )


def _value_ranks(df: DataFrame, by: list[str], value: str, rank_col: str, n_col: str,
                 buckets: int) -> DataFrame:
    """Average rank of each distinct ``(by, value)`` and the group's non-null count."""
    return value_positions(df, by, value, buckets).select(
        *by, value,
        ((F.col("_lo") + F.col("_hi")) / 2.0).cast("double").alias(rank_col),
        F.col("_n").alias(n_col),
    )


def average_rank(df: DataFrame, by: list[str], value: str, rank_col: str = "rank",
                 n_col: str = "n", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add the average (mid) rank of ``value`` within ``by`` and the group's
    non-null count.  Rows with a null value keep null rank."""
    by = list(by)
    ranked = _value_ranks(df, by, value, rank_col, n_col, buckets)
    return df.join(ranked, by + [value], "left")


def exact_quantiles(df: DataFrame, by: list[str], value: str,
                    probs: dict[str, float], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact quantiles per group, interpolated at position (n - 1)p of the
    sorted non-null values (1, 2, 3, 10 give 1.75, 2.5, 4.75 for the
    quartiles).  ``probs`` maps output column -> p.  Also returns ``n``.

    Built from :func:`value_positions`: the order statistics needed are
    found by a broadcast range lookup, so no group is sorted in one task.
    """
    by = list(by)
    pos = value_positions(df, by, value, buckets)
    groups = pos.select(*by, "_n").distinct()
    targets = groups.select(
        *by, "_n",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("_q"), F.lit(float(p)).alias("_p"))
            for name, p in probs.items()])).alias("_t"))
    targets = targets.select(
        *by, "_n", "_t._q", (F.lit(1.0) + (F.col("_n") - 1) * F.col("_t._p")).alias("_pos"))
    targets = targets.select(
        *by, "_n", "_q", F.floor("_pos").alias("_k1"), F.ceil("_pos").alias("_k2"),
        (F.col("_pos") - F.floor("_pos")).alias("_frac"))
    # targets: groups x probs rows; the join is an equi-join on the group
    # keys plus a range test, broadcast by adaptive execution when small
    hit = pos.alias("v").join(
        targets.alias("t"),
        [F.col(f"v.{b}").eqNullSafe(F.col(f"t.{b}")) for b in by]
        + [((F.col("t._k1") >= F.col("v._lo")) & (F.col("t._k1") <= F.col("v._hi")))
           | ((F.col("t._k2") >= F.col("v._lo")) & (F.col("t._k2") <= F.col("v._hi")))],
        "inner")
    k1v = F.when((F.col("t._k1") >= F.col("v._lo")) & (F.col("t._k1") <= F.col("v._hi")),
                 F.col(f"v.{value}"))
    k2v = F.when((F.col("t._k2") >= F.col("v._lo")) & (F.col("t._k2") <= F.col("v._hi")),
                 F.col(f"v.{value}"))
    per = hit.groupBy(*[F.col(f"t.{b}").alias(b) for b in by], F.col("t._q").alias("_q"),
                      F.col("t._n").alias("n")).agg(
        F.max(k1v).alias("_v1"), F.max(k2v).alias("_v2"), F.max("t._frac").alias("_frac"))
    per = per.withColumn("_val", F.col("_v1") + (F.col("_v2") - F.col("_v1")) * F.col("_frac"))
    names = list(probs)
    return per.groupBy(*by, "n").pivot("_q", names).agg(F.first("_val"))


def rank_normalise(df: DataFrame, by: list[str], value: str, out: str = "z",
                   buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Blom inverse-normal transform of ``value`` within ``by`` (nulls stay
    null); ties share a score and any increasing transform gives the same z."""
    by = list(by)
    # scored once per distinct value, before the join
    ranked = _value_ranks(df, by, value, "_rank", "_nn", buckets)
    scores = with_blom(ranked, "_rank", "_nn", out).drop("_rank", "_nn")
    return df.join(scores, by + [value], "left")


def bh_adjust(df: DataFrame, p: str = "p", by: list[str] | None = None,
              out: str = "q") -> DataFrame:
    """Benjamini-Hochberg q-values over non-null ``p`` within ``by``.

    q(i) = min over j >= i of m·p(j)/j, capped at 1, with m the number of
    non-null p.  Meant for result tables (one row per tested feature).
    """
    by = list(by or [])
    part = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(1))
    # null p come last and are not counted, so the table is computed only once
    w = part.orderBy(F.col(p).asc_nulls_last())
    ranked = df.withColumn("_i", F.row_number().over(w)).withColumn("_m", F.count(p).over(part))
    tail = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    q = F.least(F.lit(1.0), F.min(F.col("_m") * F.col(p) / F.col("_i")).over(tail))
    return ranked.withColumn(out, F.when(F.col(p).isNotNull(), q)).drop("_i", "_m")


def significant(q: Column | str, alpha: float = 0.05, inclusive: bool = True) -> Column:
    q = F.col(q) if isinstance(q, str) else q
    return (q <= alpha) if inclusive else (q < alpha)

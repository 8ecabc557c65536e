"""Association summary statistics: collation, exports, loci, clumping,
single-causal-variant fine-mapping and colocalisation.

Summary statistics are long tables (one row per trait and variant).  Range
lookups (variants in a locus window) are binned equi-joins on chromosome
and a 1 Mb position bin followed by an exact ``between``; greedy clumping
runs per trait and chromosome on the significant candidates only.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Genome-wide significance, p <= 5e-8, in -log10 form.
GENOME_WIDE_LOG10P = -math.log10(5e-8)
# Suggestive threshold (p < 1e-5) used for instruments and clumping.
SUGGESTIVE_LOG10P = 5.0
# Median of the chi-square distribution with one degree of freedom.
CHISQ1_MEDIAN = 0.4549364
LOCUS_GAP = 1_000_000
LOCUS_FLANK = 500_000
BIN = 1_000_000
# Prior standard deviation of a causal effect (sqrt(W)) for Bayes factors.
PRIOR_SD = 0.15
# Colocalisation priors: one trait causal, the other, both (shared variant).
P1 = 1e-4
P2 = 1e-4
P12 = 5e-6


def collate(variant_stats: DataFrame) -> DataFrame:
    """Standard summary statistics: effect allele ``allele_b`` = allele1,
    ``snid`` = chrom:pos_a_b, p from -log10 p (kept as is to survive
    underflow), minor allele frequency; failed tests and repeats removed."""
    v = variant_stats.where(F.col("beta").isNotNull() & F.col("se").isNotNull()
                            & F.col("log10p").isNotNull()).distinct()
    return v.select(
        F.lower(F.trim("trait")).alias("trait"), F.col("chrom").alias("chromosome"),
        F.col("genpos").alias("position"),
        F.concat_ws("", F.col("chrom").cast("string"), F.lit(":"), F.col("genpos").cast("string"),
                    F.lit("_"), F.col("allele0"), F.lit("_"), F.col("allele1")).alias("snid"),
        F.col("allele0").alias("allele_a"), F.col("allele1").alias("allele_b"),
        F.col("a1freq").alias("eaf"), F.least("a1freq", 1 - F.col("a1freq")).alias("maf"),
        "info", "n", "beta", "se", F.pow(F.lit(10.0), -F.col("log10p")).alias("pval"),
        F.col("log10p").alias("neglog10_p"))


def check_trait_columns(variant_stats: DataFrame, columns: list[str]) -> None:
    """Every trait must carry the same variant columns: a column that holds
    values for one trait and none for another is an error."""
    filled = variant_stats.groupBy("trait").agg(*[
        F.max(F.col(c).isNotNull().cast("int")).alias(c) for c in columns])
    patterns = filled.select(F.array(*[F.col(c) for c in columns]).alias("p")) \
        .distinct().limit(2).count()
    if patterns > 1:
        raise ValueError("traits disagree on which variant columns they carry")


def binned_range_join(rows: DataFrame, regions: DataFrame, pos: str = "genpos",
                      start: str = "region_start", end: str = "region_end",
                      chrom: str = "chrom", bin_size: int = BIN) -> DataFrame:
    """Rows inside each region (inclusive): an equi-join on chromosome and a
    position bin (regions are exploded over the bins they cover), then an
    exact ``between``.  ``regions`` columns other than ``chrom`` keep their
    names; rows' ``chrom`` is kept once."""
    r = regions.withColumn("_bin", F.explode(F.sequence(
        F.floor(F.col(start) / bin_size).cast("long"), F.floor(F.col(end) / bin_size).cast("long"))))
    x = rows.withColumn("_bin", F.floor(F.col(pos) / bin_size).cast("long"))
    j = x.join(r, [chrom, "_bin"], "inner").where(F.col(pos).between(F.col(start), F.col(end)))
    return j.drop("_bin")


def clusters(hits: DataFrame, gap: int = LOCUS_GAP) -> DataFrame:
    """Gaps and islands over hits sorted by position per trait and
    chromosome: a new cluster when the gap to the previous hit exceeds
    ``gap``.  Adds ``cluster`` (int)."""
    w = Window.partitionBy("trait", "chrom").orderBy("genpos", "variant_id")
    prev = F.lag("genpos").over(w)
    new = F.when(prev.isNull() | ((F.col("genpos") - prev) > gap), 1).otherwise(0)
    h = hits.withColumn("_new", new)
    return h.withColumn("cluster", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("_new")


def loci(variant_stats: DataFrame, min_hits: int = 2, flank: int = LOCUS_FLANK,
         threshold: float = GENOME_WIDE_LOG10P) -> DataFrame:
    """Loci per trait: clusters of genome-wide hits with at least
    ``min_hits`` hits, their lead variant (highest -log10 p; ties nearest the
    tied variants' mean position, then lowest position) and bounds lead
    +/- ``flank`` (start at least 1)."""
    hits = variant_stats.where(F.col("log10p") >= threshold).select(
        "trait", "chrom", "genpos", "variant_id", "log10p").distinct()
    c = clusters(hits)
    key = ["trait", "chrom", "cluster"]
    g = c.groupBy(*key).agg(F.count(F.lit(1)).alias("n_hits"), F.max("log10p").alias("_top"))
    g = g.where(F.col("n_hits") >= min_hits)
    tied = c.join(g, key).where(F.col("log10p") == F.col("_top"))
    mean = tied.groupBy(*key).agg(F.avg("genpos").alias("_mpos"))
    tied = tied.join(mean, key)
    lead = tied.groupBy(*key).agg(F.min(F.struct(
        F.abs(F.col("genpos") - F.col("_mpos")).alias("d"), F.col("genpos").alias("p"),
        F.col("variant_id").alias("v"), F.col("log10p").alias("l"), F.col("n_hits").alias("n")))
        .alias("_lead"))
    return lead.select(
        "trait", "chrom",
        F.greatest(F.col("_lead.p") - flank, F.lit(1)).cast("long").alias("locus_start"),
        (F.col("_lead.p") + flank).cast("long").alias("locus_end"),
        F.col("_lead.v").alias("lead_variant"), F.col("_lead.p").cast("long").alias("lead_pos"),
        F.col("_lead.l").alias("lead_log10p"), F.col("_lead.n").cast("long").alias("n_hits"))


def manhattan(variant_stats: DataFrame, loci_table: DataFrame, max_labels: int = 20) -> DataFrame:
    """Genome-wide x coordinate (offset by the maximum positions of earlier
    chromosomes) and labels: all genome-wide hits of a trait with fewer than
    ``max_labels`` of them, else the locus leads."""
    v = variant_stats.select("trait", "variant_id", "chrom", "genpos", "log10p").distinct()
    lengths = v.groupBy("chrom").agg(F.max("genpos").alias("_len"))
    # at most one row per chromosome: a single small window
    w = Window.orderBy("chrom").rowsBetween(Window.unboundedPreceding, -1)
    offsets = lengths.withColumn("_off", F.coalesce(F.sum("_len").over(w), F.lit(0)))
    hit = F.col("log10p") >= GENOME_WIDE_LOG10P
    nhits = v.groupBy("trait").agg(F.count_if(hit).alias("_nh"))
    leads = loci_table.select("trait", F.col("lead_variant").alias("variant_id"),
                              F.lit(True).alias("_lead"))
    j = v.join(F.broadcast(offsets.select("chrom", "_off")), "chrom") \
         .join(nhits, "trait").join(leads, ["trait", "variant_id"], "left")
    label = F.when(hit & ((F.col("_nh") < max_labels) | F.coalesce(F.col("_lead"), F.lit(False))),
                   F.col("variant_id"))
    return j.select("trait", "variant_id", "chrom", (F.col("_off") + F.col("genpos")).alias("x"),
                    "log10p", label.alias("label"))


def log_abf(beta="beta", se="se", prior_sd: float = PRIOR_SD) -> Column:
    """Wakefield's approximate log Bayes factor: (log(1 - r) + r z^2) / 2
    with z = beta/se and r = W / (W + se^2)."""
    w = prior_sd * prior_sd
    se2 = F.col(se) * F.col(se)
    r = F.lit(w) / (F.lit(w) + se2)
    z = F.col(beta) / F.col(se)
    return (F.log(1 - r) + r * z * z) / 2


def log_sum_exp(df: DataFrame, by: list[str], cols: dict[str, str]) -> DataFrame:
    """Per group, log(sum(exp(col))) for each output -> input column, in two
    aggregate passes (maximum, then shifted sum) to avoid overflow."""
    mx = df.groupBy(*by).agg(*[F.max(c).alias(f"_mx_{o}") for o, c in cols.items()])
    j = df.join(mx, by)
    s = j.groupBy(*by).agg(
        *[(F.first(f"_mx_{o}") + F.log(F.sum(F.exp(F.col(c) - F.col(f"_mx_{o}"))))).alias(o)
          for o, c in cols.items()],
        F.count(F.lit(1)).alias("n_snps"))
    return s


def coloc_posteriors(l1: Column, l2: Column, l12: Column, p1=P1, p2=P2, p12=P12) -> dict:
    """Posterior probabilities h0..h4 from log sums of Bayes factors of trait
    1, trait 2 and their products (hypothesis weights 1, p1 S1, p2 S2,
    p1 p2 (S1 S2 - S12), p12 S12)."""
    lp1, lp2 = F.lit(math.log(p1)), F.lit(math.log(p2))
    lp12 = F.log(p12) if isinstance(p12, Column) else F.lit(math.log(p12))
    diff = 1 - F.exp(l12 - l1 - l2)
    h = {
        "h0": F.lit(0.0),
        "h1": lp1 + l1,
        "h2": lp2 + l2,
        "h3": F.when(diff > 0, lp1 + lp2 + l1 + l2 + F.log(diff)),
        "h4": lp12 + l12,
    }
    mx = F.greatest(*[v for v in h.values()])
    total = None
    for v in h.values():
        term = F.coalesce(F.exp(v - mx), F.lit(0.0))
        total = term if total is None else total + term
    return {k: F.coalesce(F.exp(v - mx), F.lit(0.0)) / total for k, v in h.items()}


def ld_max_pairs(ld_pairs: DataFrame) -> DataFrame:
    """Unordered LD pairs (``snp1`` < ``snp2``) with the largest r2 among
    repeats and its signed r; positions follow the ids."""
    swap = F.col("snp1") > F.col("snp2")
    p = ld_pairs.select(
        F.when(swap, F.col("snp2")).otherwise(F.col("snp1")).alias("snp1"),
        F.when(swap, F.col("snp1")).otherwise(F.col("snp2")).alias("snp2"),
        "chrom",
        F.when(swap, F.col("pos2")).otherwise(F.col("pos1")).alias("pos1"),
        F.when(swap, F.col("pos1")).otherwise(F.col("pos2")).alias("pos2"), "r", "r2")
    g = p.groupBy("snp1", "snp2", "chrom", "pos1", "pos2").agg(
        F.max(F.struct("r2", "r")).alias("_m"))
    return g.select("snp1", "snp2", "chrom", "pos1", "pos2", F.col("_m.r").alias("r"),
                    F.col("_m.r2").alias("r2"))


CLUMP_SCHEMA = T.StructType([
    T.StructField("trait", T.StringType()), T.StructField("chrom", T.IntegerType()),
    T.StructField("variant_id", T.StringType()), T.StructField("genpos", T.LongType()),
    T.StructField("log10p", T.DoubleType()), T.StructField("n_clumped", T.LongType())])


def _clump_group(cands: pd.DataFrame, edges: pd.DataFrame, r2_min: float,
                 kb: float) -> pd.DataFrame:
    if cands.empty:
        return pd.DataFrame(columns=CLUMP_SCHEMA.fieldNames())
    c = cands.sort_values(["log10p", "genpos", "variant_id"], ascending=[False, True, True])
    ids = list(c["variant_id"])
    pos = dict(zip(c["variant_id"], c["genpos"]))
    nbrs: dict[str, set] = {v: set() for v in ids}
    if not edges.empty:
        e = edges[edges["r2"] >= r2_min]
        for a, b in zip(e["snp1"], e["snp2"]):
            if a in nbrs and b in nbrs and abs(pos[a] - pos[b]) <= kb * 1000:
                nbrs[a].add(b)
                nbrs[b].add(a)
    removed: set = set()
    out = []
    rows = {r.variant_id: r for r in c.itertuples(index=False)}
    for v in ids:
        if v in removed:
            continue
        gone = [u for u in nbrs[v] if u not in removed]
        removed.add(v)
        removed.update(gone)
        r = rows[v]
        out.append((r.trait, int(r.chrom), v, int(r.genpos), float(r.log10p), len(gone)))
    return pd.DataFrame(out, columns=CLUMP_SCHEMA.fieldNames())


def clump(candidates: DataFrame, ld_pairs: DataFrame, r2_min: float = 0.001,
          kb: float = 10_000) -> DataFrame:
    """Greedy LD clumping per trait and chromosome: the strongest remaining
    candidate becomes an index variant and takes its LD partners (r2 >=
    ``r2_min`` within ``kb`` kilobases; pairs absent from the panel are
    independent) out with it.

    ``candidates`` has trait, chrom, variant_id, genpos, log10p (distinct).
    Only pairs between two candidates of the same trait reach the greedy
    step, cogrouped with the candidates by (trait, chromosome); a group is
    one trait's significant variants on one chromosome.
    """
    ld = ld_max_pairs(ld_pairs).select("snp1", "snp2", "r2")
    c1 = candidates.select("trait", "chrom", F.col("variant_id").alias("snp1"))
    c2 = candidates.select(F.col("trait").alias("_t2"), F.col("variant_id").alias("snp2"))
    edges = ld.join(c1, "snp1").join(c2, "snp2").where(F.col("trait") == F.col("_t2"))
    cand = candidates.select("trait", F.col("chrom").cast("int").alias("chrom"), "variant_id",
                             F.col("genpos").cast("long").alias("genpos"),
                             F.col("log10p").cast("double").alias("log10p"))
    # keys named apart: both sides derive from the same candidates
    edges = edges.select(F.col("trait").alias("_et"), F.col("chrom").cast("int").alias("_ec"),
                         "snp1", "snp2", "r2")

    def run(c: pd.DataFrame, e: pd.DataFrame) -> pd.DataFrame:
        return _clump_group(c, e, r2_min, kb)

    return cand.groupBy("trait", "chrom").cogroup(edges.groupBy("_et", "_ec")) \
        .applyInPandas(run, CLUMP_SCHEMA)


def credible_sets(df: DataFrame, by: list[str], posterior: str = "posterior",
                  tie: str = "genpos", coverage: float = 0.95) -> DataFrame:
    """Flag ``in_cs`` for the smallest set of variants per group, by
    decreasing posterior, whose cumulative posterior reaches ``coverage``."""
    w = Window.partitionBy(*by).orderBy(F.col(posterior).desc(), F.col(tie).asc(),
                                        F.col("variant_id").asc())
    before = F.coalesce(F.sum(posterior).over(w.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0.0))
    return df.withColumn("in_cs", before < coverage)


def qq(df: DataFrame, by: list[str], value: str = "log10p") -> DataFrame:
    """Q-Q points per group: the i-th largest value against -log10(i/(n+1)).

    Positions come from bucketed ranks of distinct values and are expanded
    per distinct value, so tied values need no ordering and no group is
    sorted in one task."""
    from cohortspark.operators.ranking import value_positions
    neg = df.where(F.col(value).isNotNull()).select(*by, (-F.col(value)).alias("_neg"))
    pos = value_positions(neg, by, "_neg")
    rows = pos.select(*by, (-F.col("_neg")).alias("observed"), "_n",
                      F.explode(F.sequence("_lo", "_hi")).alias("i"))
    return rows.select(*by, F.col("i").cast("long").alias("i"), "observed",
                       (-F.log10(F.col("i") / (F.col("_n") + 1))).alias("expected"))

"""Post-association jobs over summary statistics and LD: collation, exports,
loci, clumping, fine-mapping, colocalisation and Mendelian randomisation.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame;
jobs that persist tables write them under the session's checkpoint folder
(or ``out_dir``), overwriting, and return the table read back.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark import storage
from cohortspark.functions import pvalues as PV
from cohortspark.operators import causal as M
from cohortspark.operators import finemap as FM
from cohortspark.operators import gwas as G
from cohortspark.operators.ranking import bh_adjust, exact_quantiles
from cohortspark.sources import read_table

VARIANT_COLUMNS = ["a1freq", "info", "n", "beta", "se", "chisq", "log10p"]


def _vs(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "variant_stats")


def _ld(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "ld_pairs")


# Reference SQL of the collated summary statistics over ``variant_stats``.
GWAS_COLLATE_SQL = """
SELECT DISTINCT lower(trim(trait)) AS trait, chrom AS chromosome, genpos AS position,
       CAST(chrom AS VARCHAR) || ':' || CAST(genpos AS VARCHAR) || '_' || allele0 || '_' || allele1 AS snid,
       allele0 AS allele_a, allele1 AS allele_b, a1freq AS eaf, least(a1freq, 1 - a1freq) AS maf,
       info, n, beta, se, power(10.0, -log10p) AS pval, log10p AS neglog10_p
FROM variant_stats WHERE beta IS NOT NULL AND se IS NOT NULL AND log10p IS NOT NULL
"""


def gwas_collate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Standard summary statistics written partitioned by trait and chromosome."""
    vs = _vs(spark, data_dir)
    G.check_trait_columns(vs, VARIANT_COLUMNS)
    path = storage.job_dir(spark, "gwas_collate", out_dir)
    out = storage.write_table(G.collate(vs), path, partition_by=["trait", "chromosome"])
    return out.select("trait", F.col("chromosome").cast("int"), "position", "snid", "allele_a",
                      "allele_b", "eaf", "maf", "info", "n", "beta", "se", "pval", "neglog10_p")


def loci_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.loci(_vs(spark, data_dir))


# Reference SQL of the genome-wide loci per trait over ``variant_stats``.
GWAS_LOCI_REPORT_SQL = """
WITH h AS (
  SELECT DISTINCT trait, chrom, genpos, variant_id, log10p FROM variant_stats
  WHERE log10p IS NOT NULL AND log10p >= -log10(5e-8)
), o AS (
  SELECT *, genpos - lag(genpos) OVER (PARTITION BY trait, chrom ORDER BY genpos) AS gap FROM h
), c AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY trait, chrom ORDER BY genpos, variant_id
                    ROWS UNBOUNDED PRECEDING) AS locus
  FROM o
), m AS (
  SELECT trait, chrom, locus, count(*) AS n_hits, max(log10p) AS mx
  FROM c GROUP BY trait, chrom, locus HAVING count(*) >= 2
), tied AS (
  SELECT c.trait, c.chrom, c.locus, c.genpos, c.variant_id, c.log10p, m.n_hits,
         avg(c.genpos) OVER (PARTITION BY c.trait, c.chrom, c.locus) AS mp
  FROM c JOIN m ON c.trait = m.trait AND c.chrom = m.chrom AND c.locus = m.locus
  WHERE c.log10p = m.mx
), lead AS (
  SELECT *, row_number() OVER (PARTITION BY trait, chrom, locus
                               ORDER BY abs(genpos - mp), genpos) AS rn
  FROM tied
)
SELECT trait, chrom, greatest(genpos - 500000, 1) AS locus_start, genpos + 500000 AS locus_end,
       variant_id AS lead_variant, genpos AS lead_pos, log10p AS lead_log10p, n_hits
FROM lead WHERE rn = 1
"""


def gwas_loci_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loci of genome-wide hits per trait with lead variants and bounds (written)."""
    path = storage.job_dir(spark, "gwas_loci", out_dir)
    t = storage.write_table(loci_table(spark, data_dir), path)
    return t.select("trait", "chrom", "locus_start", "locus_end", "lead_variant", "lead_pos",
                    "lead_log10p", "n_hits")


# Reference SQL of the marker export over a ``variant_stats`` view.
EXPORT_MARKERS_SQL = """
SELECT DISTINCT trait, 'chr' || CAST(chrom AS VARCHAR) || ':' || CAST(genpos AS VARCHAR) AS marker,
       power(10.0, -log10p) AS p_value
FROM variant_stats WHERE log10p IS NOT NULL
"""


def export_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """MarkerName / p-value export with ids shortened to chrN:pos."""
    v = _vs(spark, data_dir).where(F.col("log10p").isNotNull())
    return v.select("trait", F.concat(F.lit("chr"), F.col("chrom").cast("string"), F.lit(":"),
                                      F.col("genpos").cast("string")).alias("marker"),
                    F.pow(F.lit(10.0), -F.col("log10p")).alias("p_value")).distinct()


# Reference SQL of the eleven-column export over ``variant_stats``.
EXPORT_LDSC_SQL = """
SELECT DISTINCT trait, variant_id AS snp, allele1 AS a1, allele0 AS a2, beta / se AS z,
       power(10.0, -log10p) AS p, a1freq AS frq, info, n, beta, se, chrom AS chr, genpos AS bp
FROM variant_stats WHERE beta IS NOT NULL AND se IS NOT NULL
"""


def export_ldsc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven-column export for heritability tools; allele1 is the effect allele."""
    v = M.tested(_vs(spark, data_dir))
    return v.select("trait", F.col("variant_id").alias("snp"), F.col("allele1").alias("a1"),
                    F.col("allele0").alias("a2"), (F.col("beta") / F.col("se")).alias("z"),
                    F.pow(F.lit(10.0), -F.col("log10p")).alias("p"), F.col("a1freq").alias("frq"),
                    "info", "n", "beta", "se", F.col("chrom").alias("chr"),
                    F.col("genpos").alias("bp"))


def _windows(loci: DataFrame) -> DataFrame:
    return loci.select("chrom", F.col("trait").alias("locus_trait"), "lead_variant", "lead_pos",
                       F.col("locus_start").alias("region_start"),
                       F.col("locus_end").alias("region_end"))


# Reference SQL of the per-locus z-file rows.
EXPORT_REGION_Z_SQL = """
WITH loci AS (""" + GWAS_LOCI_REPORT_SQL + """),
v AS (
  SELECT DISTINCT trait, variant_id, chrom, genpos, allele0, allele1, a1freq, beta, se
  FROM variant_stats WHERE beta IS NOT NULL AND se IS NOT NULL
)
SELECT l.trait, l.lead_variant, v.variant_id AS rsid, lpad(CAST(v.chrom AS VARCHAR), 2, '0') AS chromosome,
       v.genpos AS position, v.allele0 AS allele1, v.allele1 AS allele2,
       least(v.a1freq, 1 - v.a1freq) AS maf, v.beta, v.se
FROM loci l JOIN v ON v.trait = l.trait AND v.chrom = l.chrom
  AND v.genpos BETWEEN l.locus_start AND l.locus_end
"""


def export_region_z(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-locus z rows for fine-mapping, written one folder per locus."""
    v = M.tested(_vs(spark, data_dir))
    j = G.binned_range_join(v, _windows(loci_table(spark, data_dir)))
    j = j.where(F.col("trait") == F.col("locus_trait"))
    out = j.select("trait", "lead_variant", F.col("variant_id").alias("rsid"),
                   F.lpad(F.col("chrom").cast("string"), 2, "0").alias("chromosome"),
                   F.col("genpos").alias("position"), F.col("allele0").alias("allele1"),
                   F.col("allele1").alias("allele2"),
                   F.least("a1freq", 1 - F.col("a1freq")).alias("maf"), "beta", "se")
    path = storage.job_dir(spark, "region_z", out_dir)
    t = storage.write_table(out, path, partition_by=["trait", "lead_variant"])
    return t.select("trait", "lead_variant", "rsid", "chromosome", "position", "allele1",
                    "allele2", "maf", "beta", "se")


# Reference SQL of the suggestive and genome-wide hits over ``variant_stats``.
SIGNIFICANT_VARIANTS_SQL = """
SELECT DISTINCT trait, variant_id, chrom, genpos, log10p,
       log10p >= -log10(5e-8) AS genome_wide
FROM variant_stats WHERE log10p IS NOT NULL AND log10p >= 5
"""


def significant_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggestive variants (-log10 p >= 5) with a genome-wide flag."""
    v = _vs(spark, data_dir).where(F.col("log10p") >= G.SUGGESTIVE_LOG10P)
    return v.select("trait", "variant_id", "chrom", "genpos", "log10p",
                    (F.col("log10p") >= G.GENOME_WIDE_LOG10P).alias("genome_wide")).distinct()


# Reference SQL of the inflation factor per trait over ``variant_stats``.
GENOMIC_INFLATION_SQL = """
SELECT trait, count(*) AS n, round(median(chisq) / 0.4549364, 3) AS lambda
FROM variant_stats WHERE chisq IS NOT NULL GROUP BY trait
"""


def genomic_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median chi-square over its expected value per trait."""
    q = exact_quantiles(_vs(spark, data_dir).distinct(), ["trait"], "chisq", {"med": 0.5})
    return q.select("trait", "n", F.round(F.col("med") / G.CHISQ1_MEDIAN, 3).alias("lambda"))


# Reference SQL of the Q-Q plot points per trait over ``variant_stats``.
QQ_POINTS_SQL = """
WITH r AS (
  SELECT trait, log10p,
         row_number() OVER (PARTITION BY trait ORDER BY log10p DESC) AS i,
         count(*) OVER (PARTITION BY trait) AS n
  FROM variant_stats WHERE log10p IS NOT NULL
)
SELECT trait, i, log10p AS observed, -log10(CAST(i AS DOUBLE) / (n + 1)) AS expected FROM r
"""


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against expected -log10 p per trait."""
    return G.qq(_vs(spark, data_dir).distinct(), ["trait"]).select(
        "trait", "i", "observed", "expected")


# Reference SQL of the Manhattan plot points and labels.
MANHATTAN_POINTS_SQL = """
WITH loci AS (""" + GWAS_LOCI_REPORT_SQL + """),
mx AS (SELECT chrom, max(genpos) AS m FROM variant_stats GROUP BY chrom),
off AS (
  SELECT chrom, coalesce(sum(m) OVER (ORDER BY chrom ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS base
  FROM mx
), v AS (SELECT DISTINCT trait, variant_id, chrom, genpos, log10p FROM variant_stats),
hits AS (SELECT trait, count(*) AS nh FROM v WHERE log10p >= 7.30103 GROUP BY trait)
SELECT v.trait, v.variant_id, v.chrom, CAST(off.base + v.genpos AS BIGINT) AS x, v.log10p,
       CASE WHEN v.log10p >= 7.30103 AND coalesce(h.nh, 0) < 20 THEN v.variant_id
            WHEN v.log10p >= 7.30103 AND l.lead_variant IS NOT NULL THEN v.variant_id END AS label
FROM v JOIN off ON v.chrom = off.chrom
  LEFT JOIN hits h ON v.trait = h.trait
  LEFT JOIN (SELECT DISTINCT trait, lead_variant FROM loci) l
    ON v.trait = l.trait AND v.variant_id = l.lead_variant
"""


def manhattan_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genome-wide coordinates and labels of every association row."""
    vs = _vs(spark, data_dir)
    return G.manhattan(vs, G.loci(vs))


# Reference SQL of the smallest-error rows per trait and variant.
BEST_PER_VARIANT_SQL = """
WITH v AS (
  SELECT DISTINCT trait, variant_id, beta, se, log10p FROM variant_stats WHERE se IS NOT NULL
)
SELECT v.trait, v.variant_id, v.beta, v.se, v.log10p
FROM v JOIN (SELECT trait, variant_id, min(se) AS se FROM v GROUP BY trait, variant_id) m
  ON v.trait = m.trait AND v.variant_id = m.variant_id AND v.se = m.se
"""


def best_per_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with the smallest SE per trait and variant (ties kept)."""
    v = _vs(spark, data_dir).where(F.col("se").isNotNull()).select(
        "trait", "variant_id", "beta", "se", "log10p").distinct()
    m = v.groupBy("trait", "variant_id").agg(F.min("se").alias("se"))
    return v.join(m, ["trait", "variant_id", "se"], "left_semi").select(
        "trait", "variant_id", "beta", "se", "log10p")


# Reference SQL of the association rows within 500 kb of each locus lead.
VARIANTS_IN_REGIONS_SQL = """
WITH loci AS (""" + GWAS_LOCI_REPORT_SQL + """),
v AS (SELECT DISTINCT trait, variant_id, chrom, genpos FROM variant_stats)
SELECT DISTINCT l.trait AS locus_trait, l.lead_variant, v.trait, v.variant_id, v.genpos
FROM loci l JOIN v ON v.chrom = l.chrom
  AND v.genpos BETWEEN l.lead_pos - 500000 AND l.lead_pos + 500000
"""


def variants_in_regions(spark: SparkSession, data_dir: str, flank: int = G.LOCUS_FLANK,
                        snps_only: bool = False) -> DataFrame:
    """Association rows of any trait inside each locus window (inclusive)."""
    v = _vs(spark, data_dir).select("trait", "variant_id", "chrom", "genpos", "allele0",
                                    "allele1").distinct()
    if snps_only:
        v = v.where((F.length("allele0") == 1) & (F.length("allele1") == 1))
    lo = loci_table(spark, data_dir).select(
        "chrom", F.col("trait").alias("locus_trait"), "lead_variant",
        (F.col("lead_pos") - flank).alias("region_start"),
        (F.col("lead_pos") + flank).alias("region_end"))
    j = G.binned_range_join(v, lo)
    return j.select("locus_trait", "lead_variant", "trait", "variant_id", "genpos").distinct()


VARIANT_ID = r"^([^:]*):([^_]*)_([^_]*)_([^_]*)$"


# Reference SQL of the parsed variant ids over ``variant_stats``.
SPLIT_VARIANT_ID_SQL = """
WITH v AS (SELECT DISTINCT variant_id FROM variant_stats)
SELECT variant_id,
  TRY_CAST(nullif(regexp_extract(variant_id, '^([^:]*):([^_]*)_([^_]*)_([^_]*)$', 1), '')
           AS INTEGER) AS chromosome,
  TRY_CAST(nullif(regexp_extract(variant_id, '^([^:]*):([^_]*)_([^_]*)_([^_]*)$', 2), '')
           AS BIGINT) AS position,
  nullif(regexp_extract(variant_id, '^([^:]*):([^_]*)_([^_]*)_([^_]*)$', 3), '') AS allele_a,
  nullif(regexp_extract(variant_id, '^([^:]*):([^_]*)_([^_]*)_([^_]*)$', 4), '') AS allele_b
FROM v
"""


def split_variant_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chromosome, position and alleles parsed from CHR:POS_A_B ids."""
    ids = _vs(spark, data_dir).select("variant_id").distinct()
    ok = F.col("variant_id").rlike(VARIANT_ID)

    def part(i):
        p = F.regexp_extract("variant_id", VARIANT_ID, i)
        return F.when(ok & (p != ""), p)
    return ids.select("variant_id", part(1).try_cast("int").alias("chromosome"),
                      part(2).try_cast("long").alias("position"),
                      part(3).alias("allele_a"), part(4).alias("allele_b"))


# Reference SQL of the spelled-out indel ids over ``variant_stats``.
RESOLVE_INDELS_SQL = """
WITH v AS (SELECT DISTINCT variant_id, allele0, allele1 FROM variant_stats),
w AS (
  SELECT variant_id, length(allele0) <> length(allele1) AS indel,
         CASE WHEN length(allele0) < length(allele1) THEN allele0 ELSE allele1 END AS shorter,
         CASE WHEN length(allele0) < length(allele1) THEN allele1 ELSE allele0 END AS longer
  FROM v
)
SELECT variant_id,
       CASE WHEN indel AND (ends_with(variant_id, '_I_D') OR ends_with(variant_id, '_D_I'))
            THEN split_part(variant_id, '_', 1) || '_' || shorter || '_' || longer
            ELSE variant_id END AS resolved_id,
       indel
FROM w
"""


def resolve_indels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant ids with I/D allele codes spelled out as shorter_longer."""
    v = _vs(spark, data_dir).select("variant_id", "allele0", "allele1").distinct() \
        .groupBy("variant_id").agg(F.min(F.struct("allele0", "allele1")).alias("_a"))
    a0, a1 = F.col("_a.allele0"), F.col("_a.allele1")
    indel = F.length(a0) != F.length(a1)
    longer = F.when(F.length(a0) > F.length(a1), a0).otherwise(a1)
    shorter = F.when(F.length(a0) > F.length(a1), a1).otherwise(a0)
    coded = F.col("variant_id").endswith("_I_D") | F.col("variant_id").endswith("_D_I")
    head = F.regexp_extract("variant_id", r"^([^_]*)_", 1)
    resolved = F.when(indel & coded, F.concat_ws("_", head, shorter, longer)) \
        .otherwise(F.col("variant_id"))
    return v.select("variant_id", resolved.alias("resolved_id"), indel.alias("indel"))


# Reference SQL of the allele-aligned trait pairs over ``variant_stats``.
HARMONISE_ALLELES_SQL = """
WITH v AS (
  SELECT DISTINCT trait, variant_id, chrom, genpos, upper(allele0) AS a0, upper(allele1) AS a1,
         beta, se, a1freq
  FROM variant_stats WHERE beta IS NOT NULL AND se IS NOT NULL
), j AS (
  SELECT x.trait AS exposure, y.trait AS outcome, x.variant_id, x.beta AS beta_x, x.se AS se_x,
         y.beta AS by_, y.se AS se_y, x.a1freq AS eaf_x, y.a1freq AS fy,
         NOT (x.a0 = y.a0 AND x.a1 = y.a1) AS swapped
  FROM v x JOIN v y ON x.chrom = y.chrom AND x.genpos = y.genpos AND x.trait <> y.trait
  WHERE (x.a0 = y.a0 AND x.a1 = y.a1) OR (x.a0 = y.a1 AND x.a1 = y.a0)
)
SELECT exposure, outcome, variant_id, beta_x, se_x,
       CASE WHEN swapped THEN -by_ ELSE by_ END AS beta_y, se_y, eaf_x,
       CASE WHEN swapped THEN 1 - fy ELSE fy END AS eaf_y, swapped
FROM j
"""


def harmonise_alleles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure and outcome effects aligned on shared positions, per trait pair."""
    t = M.tested(_vs(spark, data_dir))
    h = M.harmonise(t, t.drop("variant_id"), ["chrom", "genpos"])
    return h.select("exposure", "outcome", "variant_id", F.col("bx").alias("beta_x"),
                    F.col("sx").alias("se_x"), F.col("by").alias("beta_y"),
                    F.col("sy").alias("se_y"), "eaf_x", "eaf_y", "swapped")


# Reference SQL of the LD pairs of each locus window, deduplicated.
CLEAN_LD_PANEL_SQL = """
WITH loci AS (""" + GWAS_LOCI_REPORT_SQL + """),
p AS (
  SELECT least(snp1, snp2) AS a, greatest(snp1, snp2) AS b, chrom,
         CASE WHEN snp1 <= snp2 THEN pos1 ELSE pos2 END AS pa,
         CASE WHEN snp1 <= snp2 THEN pos2 ELSE pos1 END AS pb, r, r2
  FROM ld_pairs
), m AS (
  SELECT a, b, chrom, arg_max(r, r2) AS r, max(r2) AS r2, min(pa) AS pa, min(pb) AS pb
  FROM p GROUP BY a, b, chrom
), k AS (
  SELECT l.trait, l.lead_variant, m.a AS snp1, m.b AS snp2, m.r, m.r2
  FROM loci l JOIN m ON m.chrom = l.chrom
    AND (abs(m.pa - l.lead_pos) <= 700000 OR abs(m.pb - l.lead_pos) <= 700000)
), ok AS (
  SELECT DISTINCT trait, lead_variant FROM k WHERE snp1 = lead_variant OR snp2 = lead_variant
)
SELECT k.trait, k.lead_variant, k.snp1, k.snp2, k.r, k.r2
FROM k JOIN ok ON k.trait = ok.trait AND k.lead_variant = ok.lead_variant
"""


def clean_ld_panel(spark: SparkSession, data_dir: str, flank: int = 700_000) -> DataFrame:
    """LD pairs around each locus lead (either end within +/- 700 kb),
    deduplicated by largest r2; loci missing their lead variant drop."""
    pairs = G.ld_max_pairs(_ld(spark, data_dir))
    lo = loci_table(spark, data_dir).select(
        "chrom", "trait", "lead_variant", (F.col("lead_pos") - flank).alias("region_start"),
        (F.col("lead_pos") + flank).alias("region_end"))
    a = G.binned_range_join(pairs.withColumn("_p", F.col("pos1")), lo, pos="_p")
    b = G.binned_range_join(pairs.withColumn("_p", F.col("pos2")), lo, pos="_p")
    kept = a.unionByName(b).select("trait", "lead_variant", "snp1", "snp2", "r", "r2").distinct()
    has_lead = kept.where((F.col("snp1") == F.col("lead_variant"))
                          | (F.col("snp2") == F.col("lead_variant"))) \
        .select("trait", "lead_variant").distinct()
    return kept.join(has_lead, ["trait", "lead_variant"], "left_semi")


# Reference SQL of summary statistics aligned to the LD panel's alleles.
ALIGN_TO_PANEL_SQL = """
WITH p AS (
  SELECT DISTINCT id FROM (SELECT snp1 AS id FROM ld_pairs UNION ALL SELECT snp2 FROM ld_pairs)
), pp AS (
  SELECT id, TRY_CAST(split_part(split_part(id, '_', 1), ':', 1) AS INTEGER) AS chrom,
         TRY_CAST(split_part(split_part(id, '_', 1), ':', 2) AS BIGINT) AS pos,
         split_part(id, '_', 2) AS pa, split_part(id, '_', 3) AS pb
  FROM p
), v AS (
  SELECT DISTINCT trait, chrom, genpos, allele0, allele1, beta, se, a1freq FROM variant_stats
)
SELECT v.trait, pp.id AS panel_id,
       CASE WHEN v.allele0 = pp.pa AND v.allele1 = pp.pb THEN v.beta ELSE -v.beta END AS beta, v.se,
       CASE WHEN v.allele0 = pp.pa AND v.allele1 = pp.pb THEN v.a1freq ELSE 1 - v.a1freq END AS eaf,
       NOT (v.allele0 = pp.pa AND v.allele1 = pp.pb) AS flipped
FROM v JOIN pp ON v.chrom = pp.chrom AND v.genpos = pp.pos
WHERE (v.allele0 = pp.pa AND v.allele1 = pp.pb) OR (v.allele0 = pp.pb AND v.allele1 = pp.pa)
"""


def align_to_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics flipped to the LD panel's allele order."""
    ld = _ld(spark, data_dir)
    ids = ld.select(F.col("snp1").alias("panel_id")).unionByName(
        ld.select(F.col("snp2").alias("panel_id"))).distinct()
    ids = ids.where(F.col("panel_id").rlike(VARIANT_ID)).select(
        "panel_id",
        F.regexp_extract("panel_id", VARIANT_ID, 1).try_cast("int").alias("chrom"),
        F.regexp_extract("panel_id", VARIANT_ID, 2).try_cast("long").alias("genpos"),
        F.upper(F.regexp_extract("panel_id", VARIANT_ID, 3)).alias("_pa"),
        F.upper(F.regexp_extract("panel_id", VARIANT_ID, 4)).alias("_pb"))
    v = _vs(spark, data_dir).distinct()
    j = v.join(ids, ["chrom", "genpos"])
    same = (F.upper("allele0") == F.col("_pa")) & (F.upper("allele1") == F.col("_pb"))
    rev = (F.upper("allele0") == F.col("_pb")) & (F.upper("allele1") == F.col("_pa"))
    j = j.where(same | rev)
    return j.select("trait", "panel_id",
                    F.when(same, F.col("beta")).otherwise(-F.col("beta")).alias("beta"), "se",
                    F.when(same, F.col("a1freq")).otherwise(1 - F.col("a1freq")).alias("eaf"),
                    (~same).alias("flipped")).distinct()


def ld_clump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent signals per trait by greedy LD clumping."""
    c = _vs(spark, data_dir).where(F.col("log10p") >= G.SUGGESTIVE_LOG10P).select(
        "trait", "chrom", "variant_id", "genpos", "log10p").distinct()
    return G.clump(c, _ld(spark, data_dir)).select(
        "trait", "variant_id", "chrom", "genpos", "log10p", "n_clumped")


def locus_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tested rows of each locus' own trait inside its window, with log ABF."""
    v = M.tested(_vs(spark, data_dir))
    j = G.binned_range_join(v, _windows(loci_table(spark, data_dir)))
    return j.where(F.col("trait") == F.col("locus_trait")).withColumn("labf", G.log_abf())


def fine_map_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-causal-variant posteriors per locus with 95% credible sets."""
    r = locus_rows(spark, data_dir)
    key = ["trait", "lead_variant"]
    tot = G.log_sum_exp(r, key, {"_lsum": "labf"}).select(*key, "_lsum")
    j = r.join(tot, key).withColumn("posterior", F.exp(F.col("labf") - F.col("_lsum")))
    cs = G.credible_sets(j, key)
    return cs.select("trait", "lead_variant", "variant_id", "posterior",
                     (F.col("labf") / math.log(10)).alias("log10bf"),
                     F.col("in_cs").alias("in_cs95"))


def coloc_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each locus of trait A and each other trait B: shared variants in
    the window with allele-aligned estimates and both log ABFs."""
    t = M.tested(_vs(spark, data_dir))
    a = G.binned_range_join(t, _windows(loci_table(spark, data_dir)))
    a = a.where(F.col("trait") == F.col("locus_trait"))
    a = a.select(F.col("locus_trait").alias("trait_a"), "lead_variant", "chrom", "genpos",
                 F.upper("allele0").alias("_a0"), F.upper("allele1").alias("_a1"),
                 G.log_abf().alias("l1"))
    b = t.select(F.col("trait").alias("trait_b"), "chrom", "genpos",
                 F.upper("allele0").alias("_b0"), F.upper("allele1").alias("_b1"),
                 G.log_abf().alias("l2"))
    j = a.join(b, ["chrom", "genpos"]).where(F.col("trait_a") != F.col("trait_b"))
    ok = ((F.col("_a0") == F.col("_b0")) & (F.col("_a1") == F.col("_b1"))) | \
         ((F.col("_a0") == F.col("_b1")) & (F.col("_a1") == F.col("_b0")))
    return j.where(ok).select("trait_a", "trait_b", "lead_variant", "genpos", "l1", "l2")


def coloc_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log sums of Bayes factors per trait pair and locus."""
    x = coloc_inputs(spark, data_dir).withColumn("l12", F.col("l1") + F.col("l2"))
    return G.log_sum_exp(x, ["trait_a", "trait_b", "lead_variant"],
                         {"ls1": "l1", "ls2": "l2", "ls12": "l12"})


def coloc_loci(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Posteriors h0..h4 per locus and trait pair (written)."""
    s = coloc_sums(spark, data_dir)
    h = G.coloc_posteriors(F.col("ls1"), F.col("ls2"), F.col("ls12"))
    out = s.select("trait_a", "trait_b", "lead_variant", "n_snps",
                   *[v.alias(k) for k, v in h.items()])
    return storage.write_table(out, storage.job_dir(spark, "coloc", out_dir))


P12_GRID = [1e-8, 1e-7, 1e-6, 5e-6, 1e-5, 1e-4]


def coloc_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posteriors over a grid of shared-variant priors."""
    s = coloc_sums(spark, data_dir).withColumn(
        "p12", F.explode(F.array(*[F.lit(p) for p in P12_GRID])))
    h = G.coloc_posteriors(F.col("ls1"), F.col("ls2"), F.col("ls12"), p12=F.col("p12"))
    return s.select("trait_a", "trait_b", "lead_variant", "p12", h["h3"].alias("h3"),
                    h["h4"].alias("h4"), (h["h4"] > 0.4).alias("h4_over"))


def coloc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posteriors in long form with the loci ranked by h4, then h3."""
    c = coloc_loci(spark, data_dir)
    # the ranked table has one row per locus and trait pair
    w = Window.orderBy(F.col("h4").desc(), F.col("h3").desc(), F.col("lead_variant"))
    c = c.withColumn("rank", F.rank().over(w))
    long = c.unpivot(["trait_a", "trait_b", "lead_variant", "rank"],
                     ["h0", "h1", "h2", "h3", "h4"], "hypothesis", "posterior")
    return long.select("trait_a", "trait_b", "lead_variant", "hypothesis", "posterior",
                       F.col("rank").cast("int"))


def _harmonised(spark, data_dir) -> DataFrame:
    return M.harmonised_instruments(_vs(spark, data_dir), _ld(spark, data_dir))


def mr_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Wald or IVW estimate per ordered trait pair; writes the instrument
    and estimate tables."""
    base = storage.job_dir(spark, "mr", out_dir)
    h = storage.write_table(_harmonised(spark, data_dir), f"{base}/instruments")
    est = M.main_estimates(h)
    return storage.write_table(est, f"{base}/estimates").select(
        "exposure", "outcome", "method", "n_snp", "b", "se", "p")


def mr_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wald, IVW, Egger and leave-one-out estimates per trait pair."""
    return M.all_estimates(_harmonised(spark, data_dir))


def mr_weighted_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted median estimate per trait pair."""
    return M.weighted_median(_harmonised(spark, data_dir))


def mr_weighted_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted mode estimate per trait pair."""
    return M.weighted_mode(_harmonised(spark, data_dir))


def mr_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals, odds ratios, BH q, direction and per-doubling effects."""
    r = mr_pairs(spark, data_dir)
    z = 1.959964
    r = bh_adjust(r, "p", [], "q")
    return r.select("exposure", "outcome", "b", (F.col("b") - z * F.col("se")).alias("lower"),
                    (F.col("b") + z * F.col("se")).alias("upper"), F.exp("b").alias("or"), "q",
                    F.concat_ws(" -> ", "exposure", "outcome").alias("direction"),
                    F.when(F.col("exposure") == "hcm", F.col("b") * math.log(2))
                    .alias("b_doubling"))


def instrument_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair and instrument: alleles, frequency, effects, N and flags."""
    vs = _vs(spark, data_dir)
    h = _harmonised(spark, data_dir)
    dup = vs.groupBy(F.col("trait").alias("exposure"), "variant_id").agg(
        (F.count(F.lit(1)) > 1).alias("duplicated"))
    x = vs.select(F.col("trait").alias("exposure"), "variant_id",
                  F.col("allele1").alias("effect_allele"), F.col("allele0").alias("other_allele"),
                  "n").distinct()
    j = h.select("exposure", "outcome", "variant_id", "eaf_x", "bx", "by") \
        .join(x, ["exposure", "variant_id"]).join(dup, ["exposure", "variant_id"])
    return j.select("exposure", "outcome", "variant_id", "effect_allele", "other_allele",
                    F.col("eaf_x").alias("eaf"), F.col("bx").alias("beta_x"),
                    F.col("by").alias("beta_y"), "n", F.col("n").isNull().alias("missing_n"),
                    "duplicated")


def mr_multivariable(spark: SparkSession, data_dir: str, outcome: str = "hcm") -> DataFrame:
    """Joint IVW regression of the outcome on all other traits' effects over
    the union of their instruments present in every trait."""
    from cohortspark.operators.regression import ols_by_group
    vs = _vs(spark, data_dir)
    t = M.tested(vs)
    traits = [r[0] for r in t.select("trait").distinct().orderBy("trait").collect()]
    exposures = [x for x in traits if x != outcome]
    inst = M.instruments(vs, _ld(spark, data_dir)).where(F.col("trait") != outcome) \
        .select("variant_id").distinct()
    y = t.where(F.col("trait") == outcome)
    h = M.harmonise(t.where(F.col("trait") != outcome), y, ["variant_id"]) \
        .join(inst, "variant_id", "left_semi")
    wide = h.groupBy("variant_id", "outcome", "by", "sy").pivot("exposure", exposures) \
        .agg(F.first("bx"))
    wide = wide.dropna(subset=exposures).withColumn("_w", 1 / (F.col("sy") * F.col("sy")))
    cols = {e: f"x{i}" for i, e in enumerate(exposures)}
    wide = wide.select("outcome", "by", "_w", *[F.col(f"`{e}`").alias(c) for e, c in cols.items()])
    fit = ols_by_group(wide, ["outcome"], "by", list(cols.values()), intercept=False,
                       weight="_w", scale_floor=True, dist="normal")
    rows = fit.select("outcome", F.col("n").alias("n_snp"), F.explode(F.array(*[
        F.struct(F.lit(e).alias("exposure"), F.col(f"{c}_est").alias("b"),
                 F.col(f"{c}_se").alias("se"), F.col(f"{c}_p").alias("p"))
        for e, c in cols.items()])).alias("_e"))
    return rows.select("outcome", "_e.exposure", "n_snp", "_e.b", "_e.se", "_e.p")


# Case and control counts of the binary HCM association study, and the
# population prevalence of HCM (1 in 543).
HCM_CASES = 4142
HCM_CONTROLS = 30772
HCM_PREVALENCE = 1 / 543


def liability_correlation(spark: SparkSession, data_dir: str, trait: str = "hcm",
                          ncase: float = HCM_CASES, ncontrol: float = HCM_CONTROLS,
                          prevalence: float = HCM_PREVALENCE) -> DataFrame:
    """Liability-scale variant-trait correlation of the binary trait from
    its log odds and effect-allele frequency (for Mendelian randomisation
    steps that need r rather than beta).  One row per distinct trait and
    variant with a non-null log odds; a projection, no shuffle beyond the
    de-duplication."""
    v = _vs(spark, data_dir).where((F.col("trait") == trait) & F.col("beta").isNotNull()) \
        .select("trait", "variant_id", F.col("beta").alias("lor"), F.col("a1freq").alias("af"),
                "n").dropDuplicates(["trait", "variant_id"])
    return M.liability_correlation(v, "lor", "af", ncase, ncontrol, prevalence)


WINDOW_KEY = ["locus_trait", "lead_variant", "trait"]


def window_rows(spark: SparkSession, data_dir: str, own_trait_only: bool = False) -> DataFrame:
    """Tested rows of each trait inside each locus window, with z = beta/se
    and the sample size (only the locus' own trait when ``own_trait_only``)."""
    t = M.tested(_vs(spark, data_dir))
    j = G.binned_range_join(t, _windows(loci_table(spark, data_dir)))
    if own_trait_only:
        j = j.where(F.col("trait") == F.col("locus_trait"))
    return j.select(*WINDOW_KEY, "variant_id", (F.col("beta") / F.col("se")).alias("z"), "n")


def window_pairs(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    """LD pairs (deduplicated, largest r2 kept) whose two variants are both
    among the rows of the same window and trait."""
    ld = G.ld_max_pairs(_ld(spark, data_dir)).select("snp1", "snp2", "r")
    ids = rows.select(*WINDOW_KEY, "variant_id")
    j = ld.join(ids.withColumnRenamed("variant_id", "snp1"), "snp1")
    return j.join(ids.withColumnRenamed("variant_id", "snp2"), WINDOW_KEY + ["snp2"])


def window_signals(spark: SparkSession, data_dir: str, own_trait_only: bool = False,
                   out_dir: str | None = None) -> DataFrame:
    """Sum-of-single-effects signals per locus window and trait, written
    and read back (the table feeds more than one later step)."""
    rows = window_rows(spark, data_dir, own_trait_only)
    fit = FM.susie_by_group(rows, window_pairs(spark, data_dir, rows), WINDOW_KEY)
    name = "susie_own" if own_trait_only else "susie_windows"
    return storage.write_table(fit, storage.job_dir(spark, name, out_dir))


def susie_signals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Independent signals of each locus of its own trait, from summary
    statistics and LD: one row per signal and credible-set variant."""
    s = window_signals(spark, data_dir, True, out_dir).where(F.col("in_cs"))
    return s.select(F.col("locus_trait").alias("trait"), "lead_variant", "signal", "variant_id",
                    "alpha", "purity", "prior_var",
                    (F.col("signal_lbf") / math.log(10)).alias("signal_log10bf"))


def coloc_signals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Colocalisation posteriors for every pair of a signal of the locus'
    trait and a signal of another trait in the same window."""
    fit = window_signals(spark, data_dir, False, out_dir)
    own = fit.where(F.col("trait") == F.col("locus_trait")).drop("trait")
    other = fit.where(F.col("trait") != F.col("locus_trait")).withColumnRenamed("trait", "trait_b")
    pairs = FM.coloc_signal_pairs(own, other, ["locus_trait", "lead_variant"])
    return pairs.withColumnRenamed("locus_trait", "trait_a")


def fine_map_configurations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked causal configurations (up to five variants) of each locus of
    its own trait, with Bayes factor and posterior, from z-scores and LD:
    the configurations covering 99.9% of the posterior the search found."""
    rows = window_rows(spark, data_dir, True)
    out = FM.configurations_by_group(rows, window_pairs(spark, data_dir, rows), WINDOW_KEY)
    return out.select(F.col("locus_trait").alias("trait"), "lead_variant", "rank",
                      "configuration", "k", "log10bf", "posterior")

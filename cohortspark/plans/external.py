"""Jobs that bring in other resources: summary statistics of other studies,
reference identifiers, another genome build, and genes linked to variants.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark import storage
from cohortspark.functions.frames import attach
from cohortspark.operators import causal as M
from cohortspark.operators import variant_ids as V
from cohortspark.plans import genetics
from cohortspark.sources import read_table, sumstats

# Reference SQL of the standard table over ``stats_files``.
SUMSTATS_INTAKE_SQL = r"""
WITH layouts(names) AS (VALUES
  (['rsid', 'allele_B', 'allele_A', 'eaf', 'beta', 'beta_se', 'pval', 'all_total']),
  (['rsid', 'reference_allele', 'other_allele', 'eaf', 'beta', 'se', 'p-value', 'n_samples']),
  (['rsid', 'EA', 'NEA', 'EAF', 'beta', 'se', 'pval', 'samplesize']),
  (['MarkerName', 'Allele2', 'Allele1', 'Freq1', 'Effect', 'StdErr', 'P-value'])
), heads AS (
  SELECT file, string_split(line, chr(9)) AS head, names
  FROM (SELECT DISTINCT file, line FROM stats_files WHERE line_no = 1)
  JOIN layouts ON list_has_all(string_split(line, chr(9)), names)
), cells AS (
  SELECT s.file, line_no, names, head, string_split(line, chr(9)) AS c
  FROM stats_files s JOIN heads h ON s.file = h.file WHERE line_no > 1
), picked AS (
  SELECT file, line_no, list_transform(names, lambda n: nullif(nullif(c[list_position(head, n)], ''), 'NA')) AS v
  FROM cells WHERE len(c) = len(head)
), typed AS (
  SELECT file, line_no, v[1] AS snp, upper(v[2]) AS effect_allele, upper(v[3]) AS other_allele, TRY_CAST(v[4] AS DOUBLE) AS eaf,
         TRY_CAST(v[5] AS DOUBLE) AS beta, TRY_CAST(v[6] AS DOUBLE) AS se, TRY_CAST(v[7] AS DOUBLE) AS p, TRY_CAST(v[8] AS BIGINT) AS n
  FROM picked
)
SELECT file, line_no, snp, effect_allele, other_allele, eaf, beta, se,
       CASE WHEN contains(file, 'logpval') THEN p WHEN p > 0 THEN -log10(p) END AS neglog10_p, n
FROM typed
WHERE snp IS NOT NULL AND effect_allele IS NOT NULL AND other_allele IS NOT NULL AND beta IS NOT NULL AND se > 0
"""


def sumstats_intake(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines of all files in one schema.  Writes the usable lines by file, and
    the others with the reason why each was rejected."""
    rows = sumstats.standardised(read_table(spark, data_dir, "stats_files"))
    storage.write_table(sumstats.rejected(rows), storage.job_dir(spark, "sumstats_rejected", out_dir))
    return storage.write_by(sumstats.usable(rows), storage.job_dir(spark, "sumstats", out_dir), "file")


def map_rsid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association results with the reference identifier of each variant, or
    its own id where the master list has none."""
    return V.map_rsid(read_table(spark, data_dir, "variant_stats"), read_table(spark, data_dir, "variant_names"))


def lift_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association results with each variant's position and id in the new genome build."""
    return V.lifted_ids(V.lift_over(read_table(spark, data_dir, "variant_stats"), read_table(spark, data_dir, "build_blocks").distinct()))


#: Genes of a variant that score above this are reported beside the best one.
GENE_SCORE = 0.1

# Reference SQL of the genes prioritised for each locus.
LOCUS_GENE_REPORT_SQL = """
WITH loci AS (""" + genetics.GWAS_LOCI_REPORT_SQL + """),
v AS (
  SELECT DISTINCT * FROM variant_stats WHERE beta IS NOT NULL AND se IS NOT NULL
), w AS (
  SELECT l.lead_variant, v.*, (ln(1 - r) + r * (v.beta / v.se) ** 2) / 2 AS labf
  FROM loci l JOIN (SELECT *, 0.0225 / (0.0225 + se * se) AS r FROM v) v
    ON v.trait = l.trait AND v.chrom = l.chrom AND v.genpos BETWEEN l.locus_start AND l.locus_end
), p AS (
  SELECT *, exp(labf - top) / sum(exp(labf - top)) OVER (PARTITION BY trait, lead_variant) AS posterior
  FROM (SELECT *, max(labf) OVER (PARTITION BY trait, lead_variant) AS top FROM w)
), t AS (
  SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY trait, lead_variant ORDER BY posterior DESC, genpos, variant_id) = 1
), moved AS (
  SELECT t.*, b.new_chrom || '_' || CASE b.strand WHEN '-' THEN b.new_start + (b."end" - t.genpos) ELSE b.new_start + (t.genpos - b.start) END
              || '_' || t.allele0 || '_' || t.allele1 AS new_id
  FROM t LEFT JOIN (SELECT DISTINCT * FROM build_blocks) b ON b.chrom = t.chrom AND t.genpos BETWEEN b.start AND b."end"
), g AS (
  SELECT *, max(score) OVER (PARTITION BY variant) AS best FROM (SELECT DISTINCT * FROM gene_scores WHERE score IS NOT NULL)
)
SELECT trait, lead_variant, variant_id, posterior, beta, se, log10p, gene, score, tss_distance
FROM moved LEFT JOIN (SELECT * FROM g WHERE score > 0.1 OR score = best) g ON g.variant = moved.new_id
"""


def locus_gene_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The most probable causal variant of every locus and its prioritised
    genes: those scoring above GENE_SCORE, and the best even if it doesn't.

    Gene scores are in the new genome build.  A locus whose variant is in no
    block or has no scored gene keeps a row without gene.  Writes the report by
    trait."""
    rows = read_table(spark, data_dir, "variant_stats").where("beta IS NOT NULL AND se IS NOT NULL").distinct()
    posteriors = genetics.fine_map_single(spark, data_dir).select("trait", "lead_variant", "variant_id", "posterior")
    order = F.struct((-F.col("posterior")).alias("p"), "genpos", "variant_id")
    found = ["chrom", "genpos", "allele0", "allele1", "variant_id", "posterior", "beta", "se", "log10p"]
    top = posteriors.join(rows, ["trait", "variant_id"]).groupBy("trait", "lead_variant").agg(
        F.min_by(F.struct(*found), order).alias("top")).select("trait", "lead_variant", "top.*")
    moved = V.lift_over(top, read_table(spark, data_dir, "build_blocks").distinct())
    scored = read_table(spark, data_dir, "gene_scores").where("score IS NOT NULL").distinct()
    best = scored.groupBy("variant").agg(F.max("score").alias("best"))
    genes = scored.join(best, "variant").where((F.col("score") > GENE_SCORE) | (F.col("score") == F.col("best"))).drop("best")
    new_id = F.concat_ws("_", "new_chrom", "new_pos", "allele0", "allele1")
    report = moved.withColumn("variant", F.when(F.col("lifted"), new_id)).join(genes, "variant", "left").select(
        "trait", "lead_variant", "variant_id", "posterior", "beta", "se", "log10p", "gene", "score", "tss_distance")
    return storage.write_by(report, storage.job_dir(spark, "locus_genes", out_dir), "trait")


def external_mr(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Causal effect of every trait on the outcome of every other study's file.

    A trait's independent instruments are looked up in the file by reference
    identifier (the first usable line counts) and aligned to the trait's effect
    allele.  Writes the aligned instruments by trait and file, and the
    instruments that each file lacks."""
    base = storage.job_dir(spark, "external_mr", out_dir)
    chosen = M.instruments(read_table(spark, data_dir, "variant_stats"), read_table(spark, data_dir, "ld_pairs"))
    chosen = storage.write_table(V.map_rsid(chosen, read_table(spark, data_dir, "variant_names")).select(
        "trait", "rsid", "variant_id", "allele0", "allele1", "a1freq", "beta", "se"), f"{base}/instruments")
    lines = read_table(spark, data_dir, "stats_files")
    wanted = chosen.select(F.col("rsid").alias("snp")).distinct()
    first = sumstats.usable(sumstats.standardised(lines)).join(wanted, "snp", "left_semi").groupBy("file", "snp").agg(
        F.min_by(F.struct("effect_allele", "other_allele", "eaf", "beta", "se"), "line_no").alias("at"))
    outcomes = storage.write_table(first.select(
        F.col("snp").alias("rsid"), F.col("file").alias("trait"), F.col("at.other_allele").alias("allele0"),
        F.col("at.effect_allele").alias("allele1"), F.col("at.eaf").alias("a1freq"), "at.beta", "at.se"), f"{base}/lines")
    files = lines.groupBy().agg(F.collect_set("file").alias("files"))  # one name for each file
    holding = outcomes.groupBy("rsid").agg(F.collect_set("trait").alias("holding"))
    missing = storage.write_table(attach(chosen.join(holding, "rsid", "left"), files).select(
        F.col("trait").alias("exposure"), "variant_id", "rsid",
        F.explode(F.array_except("files", F.coalesce("holding", F.array().cast("array<string>")))).alias("outcome")), f"{base}/missing")
    aligned = storage.write_by(M.harmonise(chosen, outcomes, ["rsid"]), f"{base}/aligned", "exposure", "outcome")
    lacking = missing.groupBy("exposure", "outcome").agg(F.count("*").alias("n_missing"))
    return M.main_estimates(aligned).join(lacking, ["exposure", "outcome"], "left").select(
        "exposure", "outcome", "method", "n_snp", F.coalesce("n_missing", F.lit(0)).cast("long").alias("n_missing"), "b", "se", "p")

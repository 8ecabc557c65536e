"""Summary statistics of other studies: text files in several column layouts.

Studies name and order the columns of their files as they like.  Here each
file's own header tells where its columns are, so files of different layouts
are read together, as one table of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: What the layouts call the columns of the standard table.  All names of a
#: layout must stand in a file's header; of several that do, the first counts.
STANDARD = ["snp", "effect_allele", "other_allele", "eaf", "beta", "se", "p", "n"]
LAYOUTS = {
    "case-control scan": ["rsid", "allele_B", "allele_A", "eaf", "beta", "beta_se", "pval", "all_total"],
    "trans-ancestry meta-analysis": ["rsid", "reference_allele", "other_allele", "eaf", "beta", "se", "p-value", "n_samples"],
    "effect and non-effect alleles": ["rsid", "EA", "NEA", "EAF", "beta", "se", "pval", "samplesize"],
    "fixed-effect meta-analysis": ["MarkerName", "Allele2", "Allele1", "Freq1", "Effect", "StdErr", "P-value"],
}
#: Files with this in their name hold -log10 p in the column of p.
LOG_P = "logpval"
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of text files (a folder, a glob or a list; gzip is fine) as
    ``file``, ``line_no`` from 1, and ``line``.

    Large files are read by many tasks.  Each numbers its own lines, and the
    sizes of a file's earlier blocks are added, so no line is shuffled.
    """
    rows = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))
    blocks = rows.groupBy("path", "block").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = F.coalesce(F.sum("n").over(Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.select("path", "block", "first", earlier.alias("earlier"))
    return rows.join(blocks, ["path", "block"]).select("file", (F.col("row") - F.col("first") + F.col("earlier") + 1).alias("line_no"), "line")


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file its number of columns, and where the standard columns are
    (from 0; null ``at`` for a file of no layout)."""
    cells = F.split(F.min("line"), "\t", -1)
    heads = lines.where("line_no = 1").groupBy("file").agg(cells.alias("cells"))
    places = [F.when(F.forall(F.array(*[F.lit(n) for n in names]), lambda n: F.array_contains("cells", n)), F.struct(*[
        (F.array_position("cells", names[i]) - 1 if i < len(names) else F.lit(None).cast("long")).cast("int").alias(c)
        for i, c in enumerate(STANDARD)])) for names in LAYOUTS.values()]
    return heads.select("file", F.size("cells").alias("width"), F.coalesce(*places).alias("at"))


def number(cell: Column) -> Column:
    return F.when(cell.rlike(NUMBER), F.trim(cell).try_cast("double"))


def standardised(lines: DataFrame) -> DataFrame:
    """Every line but the headers in the standard columns, with ``reason``:
    null for a usable line, else why it can't be used.

    A line is usable if it has as many cells as its header, an id, both
    alleles, an effect, and a standard error above 0.  The header of a file of
    no layout is kept as one more unusable line.  Empty cells, 'NA' and numbers
    that can't be read are null.  Repeated lines stay.
    """
    rows = lines.join(file_headers(lines), "file", "left").where("line_no > 1 OR at IS NULL").select(
        "file", "line_no", "line", "width", "at", F.split("line", "\t", -1).alias("cells"))

    def cell(name: str) -> Column:
        c = F.get("cells", F.col("at")[name])
        return F.when((c != "") & (c != "NA"), c)

    values = {c: cell(c) if i < 3 else number(cell(c)) for i, c in enumerate(STANDARD)}
    rows = rows.select("file", "line_no", "line", "width", "at", "cells", *[v.alias(c) for c, v in values.items()])
    null = F.col("at").isNull()
    reason = (F.when(F.col("width").isNull(), "file without header").when(null, "file of no known layout")
              .when(F.size("cells") != F.col("width"), "other number of cells than the header").when(F.col("snp").isNull(), "no id")
              .when(F.col("effect_allele").isNull() | F.col("other_allele").isNull(), "allele missing")
              .when(F.col("beta").isNull(), "no effect").when(F.col("se").isNull() | (F.col("se") <= 0), "no standard error above 0"))
    log_p = F.when(F.col("file").contains(LOG_P), F.col("p")).when(F.col("p") > 0, -F.log10("p"))
    return rows.select(
        "file", "line_no", "snp", F.upper("effect_allele").alias("effect_allele"), F.upper("other_allele").alias("other_allele"), "eaf",
        "beta", "se", log_p.alias("neglog10_p"), F.col("n").try_cast("long").alias("n"), reason.alias("reason"), "line")


def usable(rows: DataFrame) -> DataFrame:
    return rows.where("reason IS NULL").drop("reason", "line")


def rejected(rows: DataFrame) -> DataFrame:
    return rows.where("reason IS NOT NULL").select("file", "line_no", "reason", "line")

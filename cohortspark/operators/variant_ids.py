"""Variant identifiers across reference resources: replacing position-based
ids by reference identifiers, and moving positions between genome builds.

Both are joins against a reference table that is as large as the genome's
variant catalogue (hundreds of millions of rows), so neither side is
broadcast: the id lookup is a shuffled equi-join on the id text and the
build move is a binned range join (chromosome and 1 Mb bin as equi-keys,
exact bounds as the join condition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Width of the position bins of the range join.
BIN = 1_000_000


def position_id(chrom, pos, a, b) -> Column:
    """'chrom:pos_a_b', the position-based variant id."""
    return F.concat_ws("", F.col(chrom).cast("string"), F.lit(":"), F.col(pos).cast("string"),
                       F.lit("_"), F.col(a), F.lit("_"), F.col(b))


def reference_ids(master: DataFrame) -> DataFrame:
    """Lookup of position-based id -> reference identifier from a master
    list (row_no, chrom, pos, allele1, allele2, rsids).  Each master row
    answers for both allele orders; ``rsids`` may list several comma-separated
    identifiers (the first is used) or be 'NA' or null (no identifier).  Later
    rows replace earlier ones, also with no identifier."""
    rsid = F.trim(F.split(F.col("rsids"), ",").getItem(0))
    ids = master.select("row_no", F.when((rsid != "NA") & (rsid != ""), rsid).alias("rsid"), F.explode(F.array(
        position_id("chrom", "pos", "allele1", "allele2"), position_id("chrom", "pos", "allele2", "allele1"))).alias("_id"))
    last = ids.groupBy("_id").agg(F.max(F.struct("row_no", "rsid")).alias("last"))
    return last.select("_id", F.col("last.rsid").alias("rsid")).where("rsid IS NOT NULL")


def map_rsid(rows: DataFrame, master: DataFrame, id_col: str = "variant_id") -> DataFrame:
    """Every row of ``rows`` with ``rsid``: the reference identifier of its
    position-based id in either allele order, or the id itself when the
    master list has none.  ``mapped`` tells which."""
    ids = reference_ids(master)
    j = rows.join(ids, rows[id_col] == ids["_id"], "left")
    return j.select(F.coalesce(F.col("rsid"), F.col(id_col)).alias("rsid"),
                    F.col("rsid").isNotNull().alias("mapped"), *[rows[c] for c in rows.columns])


def lift_over(rows: DataFrame, blocks: DataFrame, chrom: str = "chrom", pos: str = "genpos",
              bin_size: int = BIN) -> DataFrame:
    """Positions of ``rows`` in the target build.

    ``blocks`` (chrom, start, end, new_chrom, new_start, strand) maps the
    source interval [start, end] onto the target build starting at
    ``new_start``; on strand '-' the interval is reversed.  A position in
    several blocks gives one row per block; a position in none keeps its
    row with null ``new_chrom`` and ``new_pos`` and ``lifted`` false.
    Alleles are unchanged.  Blocks are exploded over the bins they cover,
    so the join is an equi-join on (chromosome, bin) with the exact bounds
    in the join condition."""
    b = blocks.select(F.col("chrom").alias("_bchrom"), F.col("start").alias("_start"),
                      F.col("end").alias("_end"), "new_chrom", "new_start", "strand")
    b = b.withColumn("_bin", F.explode(F.sequence(
        F.floor(F.col("_start") / bin_size).cast("long"),
        F.floor(F.col("_end") / bin_size).cast("long"))))
    x = rows.withColumn("_rbin", F.floor(F.col(pos) / bin_size).cast("long"))
    cond = [x[chrom] == b["_bchrom"], x["_rbin"] == b["_bin"],
            x[pos] >= b["_start"], x[pos] <= b["_end"]]
    j = x.join(b, cond, "left")
    new_pos = F.when(F.col("strand") == "-", F.col("new_start") + (F.col("_end") - F.col(pos))) \
        .otherwise(F.col("new_start") + (F.col(pos) - F.col("_start")))
    return j.select(*[x[c] for c in rows.columns], F.col("new_chrom"),
                    new_pos.cast("long").alias("new_pos"),
                    F.col("_start").isNotNull().alias("lifted"))


def lifted_ids(lifted: DataFrame, a: str = "allele0", b: str = "allele1") -> DataFrame:
    """Rebuild the position-based id of lifted rows from the target-build
    position (``new_variant_id``; null where the row was not lifted)."""
    return lifted.withColumn("new_variant_id", F.when(
        F.col("lifted"), position_id("new_chrom", "new_pos", a, b)))

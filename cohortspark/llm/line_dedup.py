"""Dropping lines that many documents share.

The lines seen so far lie in sorted runs of line hashes, in levels: a batch
adds a run to the first level, and a level with enough runs is merged into one
run of the next.  A new batch is anti-joined with the runs first, so lines that
are known to be frequent aren't counted again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.storage import job_dir, write_table

#: White space at the ends of a line that doesn't tell lines apart.
ENDS = " \t\n\x0b\x0c\r"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

KEY = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    bare = F.btrim(line, F.lit(ENDS))
    ascii_only = F.octet_length(bare) == F.length(bare)  # where lower() changes A-Z alone
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def document_key(id_col: str, text_col: str) -> list[Column]:
    """128 bits that name a row by its id and text, whatever is null."""
    return [F.xxhash64(F.lit(i), id_col, text_col).alias(f"d{i}") for i in (1, 2)]


def keyed_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int, batches: int) -> DataFrame:
    """One row per line with a key of at least ``min_chars``: batch, document, position, key hashes."""
    lines = docs.select(F.col(id_col).cast("long").alias("id"), *document_key(id_col, text_col),
                        F.posexplode(text_lines(F.col(text_col))).alias("pos", "line"))
    return (lines.withColumn("key", line_key(F.col("line"))).where(F.length("key") >= min_chars)
            .select(F.pmod("d1", F.lit(batches)).cast("int").alias("batch"), "id", "d1", "d2", "pos",
                    *[F.xxhash64(F.lit(i), "key").alias(h) for i, h in enumerate(KEY)]))


class LineRuns:
    """Sorted runs of (h1, h2, n_docs, first_id) in a shared folder."""

    def __init__(self, spark: SparkSession, folder: str, min_docs: int, runs_per_level: int = 2):
        self.spark, self.folder = spark, folder
        self.min_docs, self.runs_per_level = min_docs, runs_per_level
        self.levels: list[list[DataFrame]] = []
        self.written = 0

    def _write(self, run: DataFrame) -> DataFrame:
        self.written += 1
        return write_table(run.repartitionByRange(*KEY).sortWithinPartitions(*KEY), f"{self.folder}/run-{self.written:05d}")

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy(*KEY).agg(
            F.sum("n_docs").alias("n_docs"), F.min("first_id").alias("first_id"))

    def add(self, lines: DataFrame) -> None:
        """Count a batch's lines once per document and add them as a run."""
        for run in (r for level in self.levels for r in level):
            lines = lines.join(run.where(F.col("n_docs") >= self.min_docs).hint("merge"), KEY, "left_anti")
        counts = (lines.groupBy(*KEY, "d1", "d2").agg(F.min("id").alias("id"))
                  .groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_docs"), F.min("id").alias("first_id")))
        run, level = self._write(counts), 0
        while True:
            self.levels += [[]] if level == len(self.levels) else []
            self.levels[level].append(run)
            if len(self.levels[level]) < self.runs_per_level:
                return
            run, self.levels[level] = self._write(self._merged(self.levels[level])), []
            level += 1

    def frequent(self) -> DataFrame:
        """Lines found in at least ``min_docs`` documents."""
        return self._merged([r for level in self.levels for r in level]).where(F.col("n_docs") >= self.min_docs)


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False,
                      id_col: str = "doc_id", text_col: str = "text", batches: int = 4,
                      work_dir: str | None = None) -> DataFrame:
    """Drop lines whose key is found in at least ``min_docs`` documents.

    A key is the line without white space at its ends, A-Z lower-cased; keys
    shorter than ``min_chars`` stay.  With ``keep_first`` a frequent line stays
    in one document: the smallest id among those that made it frequent.

    Returns all columns of ``docs``, with the kept lines in ``text_col``, and
    ``n_lines`` (before) and ``n_dropped``.  A null or empty text is one empty
    line and becomes an empty text.  Repeated rows count as one document and
    get the same result.  Columns of ``docs`` named n_lines or n_dropped are
    replaced.
    """
    spark = docs.sparkSession
    base = job_dir(spark, "line_dedup", work_dir)
    lines = keyed_lines(docs, id_col, text_col, min_chars, batches)
    lines = write_table(lines, f"{base}/lines")
    runs = LineRuns(spark, base, min_docs)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch).drop("batch"))
    common = runs.frequent()
    if keep_first:
        hits = lines.join(common.select(*KEY, "first_id"), KEY).where(~F.col("id").eqNullSafe(F.col("first_id")))
    else:
        hits = lines.join(common.select(*KEY), KEY, "left_semi")
    drops = hits.groupBy("d1", "d2").agg(F.collect_set("pos").alias("drops"))
    keys = document_key(id_col, text_col)
    own = docs.select(F.struct(*docs.columns).alias("row"), *keys)
    all_lines, gone = text_lines(F.col(f"row.{text_col}")), F.coalesce("drops", F.array().cast("array<int>"))
    return (own.join(drops, ["d1", "d2"], "left")
            .select("row", all_lines.alias("all"), gone.alias("gone"))
            .select("row", F.size("all").cast("long").alias("n_lines"), F.size("gone").cast("long").alias("n_dropped"),
                    F.when(F.size("gone") == 0, F.coalesce(F.col(f"row.{text_col}"), F.lit(""))).otherwise(
                        F.array_join(F.transform(
                            F.array_except(F.sequence(F.lit(0), F.size("all") - 1), "gone"),
                            lambda i: F.get("all", i)), "\n")).alias("kept"))
            .select(*[(F.col("kept") if c == text_col else F.col(f"row.`{c}`")).alias(c)
                      for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped"))

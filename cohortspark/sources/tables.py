"""Readers for the cohort tables.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``.  The wide
assay table is read by an explicit schema (``eid`` long, every assay column
double) so that a shard with an integer-typed column cannot change types.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ASSAY_PREFIX = "olink_instance_"
_ASSAY_COL = re.compile(r"^olink_instance_(\d+)_(.+)$")


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def utc_instant(col: str):
    """A zone-less timestamp read as UTC wall-clock time, as an instant
    (TIMESTAMP), whatever the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col(col)))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the data folder.

    The tables record times in UTC without a zone, which Spark reads as
    TIMESTAMP_NTZ; those columns become UTC instants (TIMESTAMP).  The
    conversion is a projection over the scan, so column pruning still
    reaches the Parquet reader."""
    df = spark.read.parquet(table_path(data_dir, name))
    ntz = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)}
    if not ntz:
        return df
    return df.select(*[utc_instant(c).alias(c) if c in ntz else F.col(c) for c in df.columns])


def assay_schema(spark: SparkSession, path: str) -> T.StructType:
    """Explicit schema of the wide assay table: eid long, assays double.

    Column names come from the Parquet footer (metadata only, no data scan).
    """
    names = spark.read.parquet(path).schema.fieldNames()
    fields = [T.StructField("eid", T.LongType(), False)]
    fields += [T.StructField(n, T.DoubleType(), True) for n in names if n != "eid"]
    return T.StructType(fields)


def read_assay_wide(spark: SparkSession, data_dir: str, name: str = "protein_levels") -> DataFrame:
    """The wide assay table read with :func:`assay_schema`."""
    path = table_path(data_dir, name)
    return spark.read.schema(assay_schema(spark, path)).parquet(path)


def assay_columns(wide: DataFrame, instance: int) -> dict[str, str]:
    """Map of assay column name -> field_name (lower-cased, trimmed) for one visit."""
    out = {}
    for c in wide.columns:
        m = _ASSAY_COL.match(c)
        if m and int(m.group(1)) == instance:
            out[c] = m.group(2).strip().lower()
    return out


def assay_long(wide: DataFrame, instance: int = 0, id_col: str = "eid") -> DataFrame:
    """Unpivot one visit's assay columns to ``(eid, field_name, value)``.

    The wide rows are spread by person first: one file holds so many people
    that a few tasks would otherwise make all the long rows.  Missing cells
    and NaN are absent rows, so people with no value for the visit vanish.
    """
    cols = assay_columns(wide, instance)
    if not cols:
        raise ValueError(f"no assay columns for instance {instance}")
    pairs = ", ".join(f"'{fn}', `{c}`" for c, fn in cols.items())
    long = wide.select(id_col, *[F.col(f"`{c}`") for c in cols]).repartition(id_col).select(
        F.col(id_col).alias("eid"),
        F.expr(f"stack({len(cols)}, {pairs}) as (field_name, value)"),
    )
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))

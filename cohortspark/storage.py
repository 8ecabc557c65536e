"""Where jobs persist their tables.

Jobs write intermediate and final tables under the shared folder the
cluster names in ``spark.checkpoint.dir``; writing a table both survives
executor loss (the table is re-read, not recomputed) and cuts lineage.
Each run writes to a folder of its own unless the caller names one; then a
rerun after a stop overwrites and gives the same tables.
"""

from __future__ import annotations

import gc
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder).
    The library never invents a machine-local folder: callers set it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example with SparkContext.setCheckpointDir)")
    return root


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Folder for one run's tables: ``out_dir`` if given, else a new folder
    under the checkpoint root, so that a later run of the same job leaves
    the tables of earlier runs readable."""
    if out_dir:
        return posixpath.join(out_dir, job)
    return posixpath.join(checkpoint_root(spark), "cohortspark", f"{job}-{uuid.uuid4().hex[:12]}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet (overwrite) and return the re-read table.

    Overwrite mode makes reruns idempotent; re-reading cuts the lineage so
    later stages restart from the written files after a failure.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def free_shuffle_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs, which it does once
    both Python's and the JVM's collector have run."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def write_by(df: DataFrame, path: str, *keys: str) -> DataFrame:
    """Write ``df`` as Parquet in one folder per value of ``keys`` (overwrite)
    and return the re-read table, with the same columns and types.

    Rows are gathered by key first, so that tasks don't write a small file for
    every key; a key with very many rows is spread over several files.
    """
    df.hint("rebalance", *keys).write.mode("overwrite").partitionBy(*keys).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)

"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.storage import write_table


def _starred(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Hang each node's neighbours on the smallest node around it."""
    both = edges if smaller_only else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    centre = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    joined = both.join(centre, "a")
    if smaller_only:  # a > b: the node and its smaller neighbours
        hung = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            centre.select("a", F.col("low").alias("b")))
    else:             # its larger neighbours only
        hung = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return hung.where("a != b").distinct()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``node``, ``component``: the smallest node connected with each node of
    ``edges`` (a, b).

    Alternates between hanging larger neighbours and smaller neighbours on the
    smallest node around, until every component is a star.  Nodes' neighbours
    are never listed, and each round's edges go to ``folder``.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, turn = None, 0
    while True:
        edges = write_table(_starred(_starred(edges, False), True), f"{folder}/edges-{turn}")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 2**40)).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, turn = now, turn + 1

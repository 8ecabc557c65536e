"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach(df: DataFrame, constants: DataFrame) -> DataFrame:
    """Add the columns of a one-row table (global statistics, fitted
    constants) to every row of ``df``: a broadcast equi-join on a constant
    key, so the plan is a hash join rather than a cartesian product."""
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(constants.withColumn("_one", F.lit(1))), "_one").drop("_one")


def cuts_below(cuts: str, n: int, value: str) -> Column:
    """How many of the ``n`` values in the array column ``cuts`` are less than
    ``value``: plain comparisons, which compile, unlike a lambda over the array."""
    below = [F.coalesce((F.get(cuts, F.lit(i)) < F.col(value)).cast("int"), F.lit(0)) for i in range(n)]
    return reduce(add, below, F.lit(0))

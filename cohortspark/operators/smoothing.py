"""Local regression over any number of rows.

A fit at a grid point needs two things of the rows: how far its neighbourhood
reaches, and a few weighted sums.  Both are summed by each task over its own
rows, for all grid points together, so only grid-sized tables reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts into which a search for a distance cuts what is left of its range.
BINS = 256


def nearest_distance(rows: DataFrame, x: str, grid: np.ndarray, rank: int) -> np.ndarray:
    """For each grid point the ``rank``-th smallest distance of ``x`` from it.

    Each pass counts distances in bins and goes on inside the bin that holds the
    rank, until that bin has one distance only."""
    low, high, below = np.zeros(len(grid)), np.full(len(grid), np.inf), np.zeros(len(grid))
    edge = rows.agg(F.min(x), F.max(x)).first()
    high = np.maximum(np.abs(grid - edge[0]), np.abs(grid - edge[1]))
    while (low < high).any():
        width = np.where(high > low, (high - low) / BINS, 1.0)

        def count(batches: Iterator[pd.DataFrame], low=low, high=high, width=width) -> Iterator[pd.DataFrame]:
            for b in batches:
                d = np.abs(b[x].to_numpy(float)[:, None] - grid)
                bins = np.clip((d - low) / width, 0, BINS - 1).astype(int)
                rows_, at = np.nonzero((d >= low) & (d <= high))
                yield pd.DataFrame({"point": at, "bin": bins[rows_, at], "d": d[rows_, at]}).groupby(["point", "bin"], as_index=False).agg(
                    n=("d", "size"), least=("d", "min"), most=("d", "max"))

        found = rows.select(x).mapInPandas(count, "point int, bin int, n long, least double, most double").groupBy("point", "bin").agg(
            F.sum("n").alias("n"), F.min("least").alias("least"), F.max("most").alias("most")).toPandas()  # at most BINS rows a point
        for point, own in found.sort_values("bin").groupby("point"):
            total = below[point] + own["n"].cumsum().to_numpy()
            i = int(np.searchsorted(total, rank))
            low[point], high[point], below[point] = own["least"].iloc[i], own["most"].iloc[i], total[i] - own["n"].iloc[i]
    return low


def local_trend(rows: DataFrame, x: str, y: str, points: int = 50, span: float = 0.75) -> DataFrame:
    """Local quadratic least squares of ``y`` on ``x`` with tricube weights over
    the nearest ``span`` share of rows, at evenly spaced points from the lowest
    to the highest x: ``point``, ``x``, ``fit``.  Rows with a null are left out."""
    rows = rows.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna()
    r = rows.agg(F.count("*").alias("n"), F.min("x").alias("low"), F.max("x").alias("high")).first()
    if not r["n"]:
        return rows.sparkSession.createDataFrame([], "point int, x double, fit double")
    grid = np.linspace(r["low"], r["high"], points)
    reach = np.maximum(nearest_distance(rows, "x", grid, min(r["n"], max(3, int(span * r["n"])))), 1e-12)

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((points, 8))
        for b in batches:
            u = (b["x"].to_numpy()[:, None] - grid) / reach
            w, v = np.clip(1 - np.abs(u) ** 3, 0, None) ** 3, b["y"].to_numpy()[:, None]
            for k in range(8):
                total[:, k] += (w * u**k).sum(axis=0) if k < 5 else (w * v * u ** (k - 5)).sum(axis=0)
        yield pd.DataFrame(total, columns=[f"m{k}" for k in range(8)]).assign(point=range(points))

    sums = rows.mapInPandas(moments, ", ".join(f"m{k} double" for k in range(8)) + ", point int").groupBy("point").agg(
        *[F.sum(f"m{k}").alias(f"m{k}") for k in range(8)]).orderBy("point").collect()
    fits = [np.linalg.lstsq(np.array([[s[f"m{i + j}"] for j in range(3)] for i in range(3)]), [s["m5"], s["m6"], s["m7"]], rcond=None)[0][0]
            for s in sums]
    return rows.sparkSession.createDataFrame([(i, float(g), float(f)) for i, (g, f) in enumerate(zip(grid, fits))], "point int, x double, fit double")

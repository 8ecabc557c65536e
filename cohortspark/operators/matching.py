"""Matching of cases to controls by score, without replacement.

Greedy matching takes the closest pair again and again, which is a sequence.
But people with the same score are alike to it.  So scores are first counted on
a fine grid, the sequence runs over grid points, and the people are then dealt
out by joins.  The grid has at most 1 / ``precision`` points for any number of
people, and only its counts reach the driver.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts into which the people of one grid point are cut to be numbered.
PARTS = 256


def closest_first(cases: dict[int, int], controls: dict[int, int]) -> list[tuple[int, int, int]]:
    """Amounts that flow from points of ``controls`` to points of ``cases``
    when the closest two points are always served first; of pairs that are
    equally close, the one with the lower case, then the lower control.

    Both give amounts by place on a line: how much is wanted, and how much
    there is.  Returns (case, control, amount) in the order of serving.
    """
    points = sorted([(x, 0, n) for x, n in cases.items() if n] + [(x, 1, n) for x, n in controls.items() if n])
    place, kind, left = [p[0] for p in points], [p[1] for p in points], [p[2] for p in points]
    before, after = list(range(-1, len(points) - 1)), list(range(1, len(points) + 1))
    heap: list[tuple[int, int, int, int, int]] = []

    def meet(a: int, b: int) -> None:
        """Neighbours on the line that are a case and a control may be served."""
        if 0 <= a and b < len(points) and kind[a] != kind[b]:
            case, control = (a, b) if kind[a] == 0 else (b, a)
            heapq.heappush(heap, (place[b] - place[a], place[case], place[control], case, control))

    for i in range(len(points) - 1):
        meet(i, i + 1)
    served = []
    while heap:
        *_, case, control = heapq.heappop(heap)
        amount = min(left[case], left[control])
        if not amount:
            continue  # one of them is used up since
        served.append((place[case], place[control], amount))
        for i in (case, control):
            left[i] -= amount
            if not left[i]:
                a, b = before[i], after[i]
                if a >= 0:
                    after[a] = b
                if b < len(points):
                    before[b] = a
                meet(a, b)
    return served


def numbered(rows: DataFrame, point: str, id_col: str) -> DataFrame:
    """``rows`` with ``number`` from 0 within each grid point.  People of one
    point are numbered in parts, so a point may hold any share of them."""
    parts = rows.withColumn("part", F.pmod(F.xxhash64(id_col), F.lit(PARTS)))
    sizes = parts.groupBy(point, "part").agg(F.count("*").alias("size")).select(
        point, "part", F.coalesce(F.sum("size").over(Window.partitionBy(point).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                                  F.lit(0)).alias("earlier"))
    own = F.row_number().over(Window.partitionBy(point, "part").orderBy(id_col)) - 1
    return parts.withColumn("number", own).join(sizes, [point, "part"]).withColumn("number", F.col("number") + F.col("earlier")).drop("part", "earlier")


def match_controls(scored: DataFrame, ratios: list[int], id_col: str = "eid", case_col: str = "is_case", score_col: str = "score",
                   precision: float = 1e-6) -> DataFrame:
    """Match each case to up to k controls with the nearest scores, for each k of ``ratios``.

    The closest pairs are matched first.  No control is used twice for one k.
    Where controls run short, cases with the same score share theirs evenly, so
    their numbers differ by one at most.  Scores count as equal within
    ``precision``.  People without a score are left out.

    Returns ``ratio``, ``case_id``, ``control_id``, ``case_score``,
    ``control_score``.
    """
    spark = scored.sparkSession
    rows = scored.where(F.col(score_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(case_col).alias("is_case"), F.col(score_col).alias("score"),
        F.round(F.col(score_col) / precision).cast("long").alias("point"))
    counts = rows.groupBy("point", "is_case").count().collect()  # at most two rows for each grid point
    n_cases = {r["point"]: r["count"] for r in counts if r["is_case"]}
    controls = {r["point"]: r["count"] for r in counts if not r["is_case"]}
    flows = []
    for k in ratios:
        taken, given = dict.fromkeys(n_cases, 0), dict.fromkeys(controls, 0)
        for case, control, n in closest_first({p: k * n for p, n in n_cases.items()}, controls):
            flows.append((k, control, given[control], given[control] + n, case, taken[case] - given[control], n_cases[case]))
            taken[case] += n
            given[control] += n
    flow = spark.createDataFrame(flows, "ratio int, point long, first long, last long, case_point long, shift long, n_cases long")
    people = numbered(rows.where("NOT is_case"), "point", "id")
    dealt = people.join(flow, (people["point"] == flow["point"]) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("last"))).select(
        "ratio", F.col("id").alias("control_id"), F.col("score").alias("control_score"), F.col("case_point").alias("point"),
        F.pmod(F.col("number") + F.col("shift"), F.col("n_cases")).alias("number"))
    own = numbered(rows.where("is_case"), "point", "id").select("point", "number", F.col("id").alias("case_id"), F.col("score").alias("case_score"))
    return dealt.join(own, ["point", "number"]).select("ratio", "case_id", "control_id", "case_score", "control_score")

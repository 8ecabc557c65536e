"""Helpers that compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["participants", "protein_panels", "protein_levels", "diagnoses", "lab_results",
          "survey_answers", "variant_stats", "ld_pairs", "genotyped_samples", "genotypes",
          "variant_names", "build_blocks", "gene_scores", "stats_files"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()[:26] if hasattr(v, "hour") else v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=_key)


def assert_same(spark_df, duck_df: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Same column names, same number of rows and equal values (floats
    within tolerance) after sorting both sides."""
    cols = list(spark_df.columns)
    assert set(cols) == set(duck_df.columns), (cols, list(duck_df.columns))
    duck_df = duck_df.copy()
    for f in spark_df.schema.fields:
        if f.dataType.typeName() == "date":
            duck_df[f.name] = [None if v is None or v is pd.NaT else pd.Timestamp(v).date()
                               for v in duck_df[f.name]]
    left = rows(spark_df.toPandas(), cols)
    right = rows(duck_df, cols)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        for x, y, c in zip(a, b, cols):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(
                    x, y, rel_tol=rel, abs_tol=abs_tol), (c, a, b)
            else:
                assert x == y, (c, a, b)

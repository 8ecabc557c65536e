"""Whitened components against an eigendecomposition of the whole covariance."""

import math

import numpy as np
import pytest

from cohortspark.llm import whitening
from cohortspark.llm.queries import whitened_embeddings


def embeddings_folder(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string, i int").write.parquet(f"{tmp_path}/embeddings.parquet")
    return str(tmp_path)


def test_components_match_eigenvectors(spark, tmp_path):
    random = np.random.default_rng(4)
    values = (random.normal(size=(300, 12)) @ random.normal(size=(12, 12)) * np.geomspace(1, 1e-2, 12)).astype(np.float32)
    values[:, 5] = 0.25  # no variance
    values[:, 6] = values[:, 7]
    rows = [(i, [float(c) for c in v], "x", i) for i, v in enumerate(values)] + [(7, [float(c) for c in values[7]], None, None)]
    bad = [(900, None, "x", 1), (901, [None] * 12, "x", 1), (902, [math.nan] * 12, "x", 1), (903, [math.inf] * 12, "x", 1), (904, [1.0], "x", 1), (905, [], "x", 1)]
    got = whitened_embeddings(spark, embeddings_folder(spark, tmp_path, rows + bad)).toPandas()

    x = np.array([[math.floor(1024 * c) + 100000 for c in r[1]] for r in rows])
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    e, v = np.linalg.eigh(centred.T @ centred / n)
    e, v = e[::-1], v[:, ::-1]
    assert len(got) == 8 * n and set(got["n"]) == {n} and set(got["vec_id"]) == set(range(300))
    deviation = {r[0]: int(((n * a - sums) ** 2).sum()) for r, a in zip(rows, x)}
    assert all(deviation[i] == d for i, d in zip(got["vec_id"], got["deviation"]))
    assert got["identity_error"].max() < 1e-9
    for k in range(8):
        own = got[got["component"] == k + 1].drop_duplicates("vec_id").sort_values("vec_id")
        assert own["explained"].iloc[0] == pytest.approx(e[k] / e.sum(), rel=1e-9)
        want = (centred @ v[:, k] / np.sqrt(e[k]))[:300]
        assert np.allclose(own["whitened"] * np.sign(own["whitened"].iloc[0]), want * np.sign(want[0]), atol=1e-6)


def test_small_variances_keep_their_digits(spark):
    random = np.random.default_rng(5)
    scale = np.array([1e9, 1e5, 1e2])
    x = np.round(random.normal(size=(400, 3)) * scale).astype(np.int64)
    model = whitening.fit(spark.createDataFrame([([int(c) for c in r],) for r in x], "x array<long>"), 3)
    assert np.allclose(np.sqrt(model.variances), np.linalg.svd((x - x.mean(axis=0)) / 20, compute_uv=False), rtol=1e-7)


def test_tables_without_variance_or_rows(spark, tmp_path):
    same = whitened_embeddings(spark, embeddings_folder(spark, tmp_path / "a", [(1, [0.5, 0.5], "x", 1), (2, [0.5, 0.5], "x", 1)])).collect()
    assert len(same) == 4 and all(r["whitened"] is None and r["explained"] is None and r["deviation"] == 0 for r in same)
    assert whitened_embeddings(spark, embeddings_folder(spark, tmp_path / "b", [(1, None, "x", 1)])).collect() == []

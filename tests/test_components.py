"""Principal components of protein values.  All people are made up for the test."""

import numpy as np
import pytest

from cohortspark.plans.association import pca_scores


def test_scores_of_scaled_proteins_with_a_constant_one(spark, tmp_path):
    x = np.random.default_rng(3).normal(size=(40, 3)) * [1, 5, 20]
    rows = [(i, *map(float, r), 2.0) for i, r in enumerate(x)]
    names = [f"olink_instance_0_{c}" for c in "abcd"]
    spark.createDataFrame(rows, ["eid", *names]).write.parquet(str(tmp_path / "protein_levels.parquet"))
    got = pca_scores(spark, str(tmp_path)).orderBy("eid").toPandas()
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    u, s, _ = np.linalg.svd(z, full_matrices=False)
    assert np.allclose(np.abs(got[["pc1", "pc2", "pc3"]]), np.abs(u * s), atol=1e-8)
    assert got["explained1"][0] == pytest.approx(s[0] ** 2 / (s ** 2).sum())

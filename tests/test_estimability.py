"""Models with terms that can't be estimated, and separated classes.  All rows are made up for the test."""

import numpy as np
import pytest
from cohortspark.operators.causal import weighted_mode_value
from cohortspark.operators.logistic import logistic_by_group


@pytest.fixture(scope="module")
def rows(spark):
    random = np.random.default_rng(2)
    a, b, c = random.normal(size=(3, 80))
    unused, twice = np.zeros(80), 2 * b + 1
    y = a + b + random.normal(size=80)
    return np.column_stack([a, b, c, y]), spark.createDataFrame(
        [("g", *map(float, r)) for r in np.column_stack([a, b, c, unused, twice, y])], "g string, a double, b double, c double, unused double, twice double, y double")


def test_separated_classes_fail(spark):
    random = np.random.default_rng(3)
    x = random.normal(size=200)
    groups = {"apart": x > 1, "touching": (x > 1) | (x == np.sort(x)[100]), "mixed": x + random.normal(size=200) * 0.5 > 1, "rare": np.arange(200) == 7}
    flag = np.where(np.arange(200) % 10 == 0, 1.0, 0.0)
    data = [(g, float(v), float(a)) for g, y in groups.items() for v, a in zip(y, x)]
    data += [("quasi", float(i % 3 == 0 or f == 1), float(f)) for i, f in enumerate(flag)]  # everyone with the flag is a case
    fit = logistic_by_group(spark.createDataFrame(data, "g string, y double, x double"), ["g"], "y", ["x"])
    assert {r["g"]: r["status"] for r in fit.collect()} == {"apart": "failed", "touching": "ok", "mixed": "ok", "rare": "ok", "quasi": "failed"}


def test_mode_is_where_the_density_is_highest():
    b, w = np.array([-0.5, -0.37, -0.36, 0.2, 0.9]), np.array([1.0, 3, 2, 2, 1])
    found, h = weighted_mode_value(b, w), None
    sd, mad = b.std(ddof=1), 1.4826 * np.median(np.abs(b - np.median(b)))
    h = 0.9 * min(sd, mad) / 5**0.2
    fine = np.linspace(-1, 1, 400_001)
    density = (w * np.exp(-0.5 * ((fine[:, None] - b) / h) ** 2)).sum(axis=1)
    assert found == pytest.approx(fine[density.argmax()], abs=1e-5)

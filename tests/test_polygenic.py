"""Polygenic background against one direct two-level ridge on a small table."""

import numpy as np
import pytest

from cohortspark.operators import polygenic as P

N, CHROMS = 90, [1, 1, 2, 7]  # the chromosome of each block


@pytest.fixture(scope="module")
def study():
    """Made-up genotypes of two blocks on chromosome 1 and one each on 2 and 7, and traits that depend on them."""
    random = np.random.default_rng(3)
    blocks = [random.binomial(2, 0.3, size=(N, m)).astype(float) for m in (6, 4, 5, 3)]
    covariates = random.normal(size=(N, 2))
    g = np.concatenate(blocks, axis=1)
    y = g @ random.normal(size=(18, 2)) * 0.5 + covariates @ random.normal(size=(2, 2)) + random.normal(size=(N, 2))
    return blocks, covariates, y


def frames(spark, blocks, covariates, y):
    rows, seen = [], {}
    for c, g in zip(CHROMS, blocks):
        b = seen[c] = seen.get(c, -1) + 1
        rows += [(0, c, b, f"{c}:{b}_{j:02}", [float(x) for x in g[:, j]]) for j in range(g.shape[1])]
    rows[0][4][5] = None
    people = [(0, i, 1000 + i, *map(float, covariates[i]), *map(float, y[i])) for i in range(N)]
    return (spark.createDataFrame(rows, "batch int, chrom int, block long, variant_id string, dosages array<float>"),
            spark.createDataFrame(people, "batch int, sample_idx int, eid long, c1 double, c2 double, t1 double, t2 double"))


def offsets(spark, tmp_path, name, *data):
    g, people = frames(spark, *data)
    found = P.polygenic_background(g, people, ["c1", "c2"], ["t1", "t2"], f"{tmp_path}/{name}").toPandas()
    return found.pivot(index="eid", columns=["trait", "chrom"], values="offset").sort_index()


def direct(spark, blocks, covariates, y):
    from pyspark.sql import functions as F
    fold = np.array([r[0] for r in spark.range(1000, 1000 + N).select(F.pmod(F.xxhash64("id"), F.lit(5))).collect()])
    x = np.c_[np.ones(N), covariates]

    def rest(m):
        m = m - x @ np.linalg.lstsq(x, m, rcond=None)[0]
        return m / m.std(axis=0)

    def ridge(a, b, h):
        return np.linalg.solve(a.T @ a + a.shape[1] * (1 - h) / h * np.eye(a.shape[1]), a.T @ b)

    blocks = [g.copy() for g in blocks]
    blocks[0][5, 0] = np.delete(blocks[0][:, 0], 5).mean()
    y, out = rest(y), {}
    for t in range(2):
        columns = []
        for g in map(rest, blocks):
            for h in P.SHARES:
                p = np.zeros(N)
                for f in range(5):
                    p[fold == f] = g[fold == f] @ ridge(g[fold != f], y[fold != f, t], h)
                columns.append(p)
        w, of = np.stack(columns, axis=1), np.repeat(CHROMS, len(P.SHARES))
        for c in set(CHROMS):
            own = w[:, of != c]
            loss = [sum(((y[fold == f, t] - own[fold == f] @ ridge(own[fold != f], y[fold != f, t], h)) ** 2).sum() for f in range(5)) for h in P.SHARES]
            out[f"t{t + 1}", c] = own @ ridge(own, y[:, t], P.SHARES[int(np.argmin(loss))])
    return out


def test_equals_direct_ridge(spark, tmp_path, study, monkeypatch):
    got, want = offsets(spark, tmp_path, "a", *study), direct(spark, *study)
    assert set(got.columns) == set(want) and len(got) == N
    for key, values in want.items():
        assert np.allclose(got[key], values, atol=1e-8), key


def test_offsets_do_not_use_the_tested_chromosome(spark, tmp_path, study):
    blocks, covariates, y = study
    other = [*blocks[:2], 2 - blocks[2][::-1], blocks[3]]  # chromosome 2 holds something else
    before, after = offsets(spark, tmp_path, "a", *study), offsets(spark, tmp_path, "b", other, covariates, y)
    assert np.allclose(before["t1", 2], after["t1", 2], atol=1e-12)
    assert not np.allclose(before["t1", 1], after["t1", 1], atol=1e-3)

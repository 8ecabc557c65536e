"""Polygenic background of quantitative traits, by ridge regression in two levels.

A trait is predicted from all variants at once, so that a scan of single
variants can take the rest of the genome as given.  The first level fits each
block of neighbouring variants by itself, for several strengths of shrinkage.
The second level weighs all blocks' predictions.  For each chromosome it is
fitted again without that chromosome's blocks, so what is taken as given never
holds the tested variants.

Predictions of the first level are made for people that the fit has not seen
(in folds), and move between tasks in chunks of people.  The second level needs
only cross-products of the predictions, summed over chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark import storage

FOLDS = 5
#: Shares of variance that the predictors may explain; each stands for a strength of shrinkage.
SHARES = (0.01, 0.25, 0.5, 0.75, 0.99)
CHUNK = 4096

SAMPLES = "batch int, sample_idx binary, eid binary, fold binary, basis binary, traits binary, n long"
PARTS = "batch int, trait int, chunk int, chrom int, block long, share int, values binary"


def penalties(n_predictors: int) -> list[float]:
    return [n_predictors * (1 - h) / h for h in SHARES]


def residuals(x: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Columns of x without what the covariates explain, with variance 1 (or 0 throughout)."""
    x = x - basis @ (basis.T @ x)
    scale = x.std(axis=0)
    return x * np.where(scale > 1e-9, 1 / np.maximum(scale, 1e-9), 0)


def batch_samples(samples: DataFrame, covariates: list[str], traits: list[str]) -> DataFrame:
    """One row per batch: its people, folds, a basis of the covariates, and the traits' residuals."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("sample_idx")
        basis = np.linalg.qr(np.c_[np.ones(len(rows)), rows[covariates].to_numpy(float)])[0]
        y = residuals(rows[traits].to_numpy(float), basis)
        return pd.DataFrame({"batch": [rows["batch"].iloc[0]], "n": [len(rows)], **{k: [np.ascontiguousarray(v).tobytes()] for k, v in (
            ("sample_idx", rows["sample_idx"].to_numpy(np.int64)), ("eid", rows["eid"].to_numpy(np.int64)),
            ("fold", rows["fold"].to_numpy(np.int64)), ("basis", basis), ("traits", y))}})[SAMPLES_COLUMNS]

    fold = F.pmod(F.xxhash64("eid"), F.lit(FOLDS)).alias("fold")
    return samples.select("batch", "sample_idx", "eid", fold, *covariates, *traits).groupBy("batch").applyInPandas(pack, SAMPLES)


SAMPLES_COLUMNS = [c.split()[0] for c in SAMPLES.split(", ")]


def unseen_predictions(g: np.ndarray, y: np.ndarray, fold: np.ndarray) -> np.ndarray:
    """Ridge predictions (people x traits x SHARES), each by a fit on the other folds."""
    out = np.zeros((*y.shape, len(SHARES)))
    for f in range(FOLDS):
        own, rest = fold == f, fold != f
        values, vectors = np.linalg.eigh(g[rest].T @ g[rest])
        along = vectors.T @ (g[rest].T @ y[rest])
        for i, penalty in enumerate(penalties(g.shape[1])):
            out[own, :, i] = g[own] @ (vectors @ (along / (np.maximum(values, 0) + penalty)[:, None]))
    return out


def block_predictions(genotypes: DataFrame, samples: DataFrame) -> DataFrame:
    """First level: for every block (batch, chrom, block) its predictions of each trait, in chunks of people."""

    def fit(variants: pd.DataFrame, people: pd.DataFrame) -> pd.DataFrame:
        if variants.empty or people.empty:
            return pd.DataFrame(columns=PARTS_COLUMNS)
        p, v = people.iloc[0], variants.iloc[0]
        n = p["n"]
        at, fold = np.frombuffer(p["sample_idx"], np.int64), np.frombuffer(p["fold"], np.int64)
        basis, y = np.frombuffer(p["basis"]).reshape(n, -1), np.frombuffer(p["traits"]).reshape(n, -1)
        g = np.stack([np.asarray(d, float) for d in variants.sort_values("variant_id")["dosages"]], axis=1)[at]
        g = np.where(np.isnan(g), np.nan_to_num(np.nanmean(np.where(np.isnan(g).all(axis=0), 0, g), axis=0)), g)
        found = unseen_predictions(residuals(g, basis), y, fold)
        rows = [(v["batch"], t, c // CHUNK, v["chrom"], v["block"], i, np.ascontiguousarray(found[c:c + CHUNK, t, i]).tobytes())
                for t in range(y.shape[1]) for i in range(len(SHARES)) for c in range(0, n, CHUNK)]
        return pd.DataFrame(rows, columns=PARTS_COLUMNS)

    keys = ["batch", "chrom", "block"]
    people = genotypes.select(*keys).distinct().join(samples, "batch").withColumnsRenamed({k: f"of_{k}" for k in keys})
    return genotypes.groupBy(*keys).cogroup(people.groupBy(*[f"of_{k}" for k in keys])).applyInPandas(fit, PARTS)


PARTS_COLUMNS = [c.split()[0] for c in PARTS.split(", ")]


def response_parts(samples: DataFrame) -> DataFrame:
    """Traits and folds in the chunks and columns of the predictions: blocks -1 and -2 of chromosome 0."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in (row for b in batches for _, row in b.iterrows()):
            y, fold = np.frombuffer(p["traits"]).reshape(p["n"], -1), np.frombuffer(p["fold"], np.int64).astype(float)
            yield pd.DataFrame([(p["batch"], t, c // CHUNK, 0, block, 0, np.ascontiguousarray(x[c:c + CHUNK]).tobytes())
                                for t in range(y.shape[1]) for block, x in ((-1, y[:, t]), (-2, fold)) for c in range(0, p["n"], CHUNK)],
                               columns=PARTS_COLUMNS)

    return samples.mapInPandas(cut, PARTS)


def predictors(parts: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """The block predictions of one chunk in a fixed order: their keys, and people x predictions."""
    own = parts[parts["chrom"] > 0].sort_values(["chrom", "block", "share"])
    return own, np.stack([np.frombuffer(x) for x in own["values"]], axis=1)


def summed_products(parts: DataFrame) -> DataFrame:
    """Cross-products of all predictions and the trait for each batch, trait and fold, a row per predictor."""
    row = "batch int, trait int, fold int, i int, chrom int, values binary"

    def products(key: tuple, chunk: pd.DataFrame) -> pd.DataFrame:
        if (chunk["chrom"] > 0).sum() == 0:
            return pd.DataFrame(columns=["batch", "trait", "fold", "i", "chrom", "values"])
        own, w = predictors(chunk)
        y, fold = (np.frombuffer(chunk.loc[chunk["block"] == b, "values"].iloc[0]) for b in (-1, -2))
        x, chrom = np.c_[w, y], [*own["chrom"], 0]
        return pd.DataFrame([(key[0], key[1], f, i, chrom[i], v.tobytes()) for f in range(FOLDS)
                             for i, v in enumerate(x[fold == f].T @ x[fold == f])], columns=["batch", "trait", "fold", "i", "chrom", "values"])

    def together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[tuple, np.ndarray] = {}
        for b in batches:
            for *key, values in b.itertuples(index=False, name=None):
                total[tuple(key)] = total.get(tuple(key), 0) + np.frombuffer(values)
        yield pd.DataFrame([(*k, v.tobytes()) for k, v in total.items()], columns=["batch", "trait", "fold", "i", "chrom", "values"])

    return parts.groupBy("batch", "trait", "chunk").applyInPandas(products, row).repartition("batch", "trait", "fold", "i").mapInPandas(together, row)


def best_weights(products: np.ndarray) -> np.ndarray:
    """Ridge weights with the shrinkage that predicts unseen folds best.
    ``products``: for each fold the cross-products of predictors and trait (last)."""
    k = products.shape[1] - 1
    total, loss = products.sum(axis=0), np.zeros(len(SHARES))
    for own in products:
        rest = total - own
        for i, penalty in enumerate(penalties(k)):
            w = np.r_[np.linalg.solve(rest[:k, :k] + penalty * np.eye(k), rest[:k, k]), -1]
            loss[i] += w @ own @ w
    return np.linalg.solve(total[:k, :k] + penalties(k)[int(loss.argmin())] * np.eye(k), total[:k, k])


def polygenic_background(genotypes: DataFrame, samples: DataFrame, covariates: list[str], traits: list[str], work_dir: str) -> DataFrame:
    """Predictions of each trait for every person and chromosome, from all other chromosomes.

    ``genotypes`` has batch, chrom, block, variant_id and dosages; ``samples``
    has batch, sample_idx, eid, the covariates and the traits, all without
    nulls.  Returns ``trait``, ``eid``, ``chrom`` (the one left out) and
    ``offset``, in standard deviations of the trait without its covariates.  A
    batch with variants on one chromosome only has offsets of 0.
    """
    spark = genotypes.sparkSession
    people = storage.write_table(batch_samples(samples, covariates, traits), f"{work_dir}/samples")
    parts = storage.write_table(block_predictions(genotypes, people).union(response_parts(people)), f"{work_dir}/predictions")

    def weigh(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["fold", "i"])
        chrom = rows[rows["fold"] == 0]["chrom"].to_numpy()
        x = np.stack([np.frombuffer(v) for v in rows["values"]]).reshape(FOLDS, len(chrom), len(chrom))
        out = []
        for c in np.unique(chrom[:-1]):
            left = np.flatnonzero(chrom != c)  # the trait, last, has chromosome 0
            w = np.zeros(len(chrom) - 1)
            if len(left) > 1:
                w[left[:-1]] = best_weights(x[:, left][:, :, left])
            out.append((*key, int(c), w.tobytes()))
        return pd.DataFrame(out, columns=["batch", "trait", "chrom", "weights"])

    weights = storage.write_table(summed_products(parts).groupBy("batch", "trait").applyInPandas(
        weigh, "batch int, trait int, chrom int, weights binary"), f"{work_dir}/weights")

    def predict(chunk: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if own.empty or chunk.empty:
            return pd.DataFrame(columns=["batch", "trait", "chrom", "place", "offset"])
        _, w = predictors(chunk)
        first = chunk.iloc[0]
        return pd.concat([pd.DataFrame({"batch": first["batch"], "trait": first["trait"], "chrom": r.chrom, "place": first["chunk"] * CHUNK + np.arange(len(w)),
                                        "offset": w @ np.frombuffer(r.weights)}) for r in own.itertuples()])

    keys = ["batch", "trait", "chunk"]
    of_chunks = parts.select(*keys).distinct().join(weights, ["batch", "trait"]).withColumnsRenamed({k: f"of_{k}" for k in keys})
    offsets = parts.groupBy(*keys).cogroup(of_chunks.groupBy(*[f"of_{k}" for k in keys])).applyInPandas(
        predict, "batch int, trait int, chrom int, place long, offset double")

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in (row for b in batches for _, row in b.iterrows()):
            yield pd.DataFrame({"batch": p["batch"], "place": np.arange(p["n"]), "eid": np.frombuffer(p["eid"], np.int64)})

    names = F.array(*[F.lit(t) for t in traits])
    return offsets.join(people.mapInPandas(listed, "batch int, place long, eid long"), ["batch", "place"]).select(
        names[F.col("trait")].alias("trait"), "eid", "chrom", "offset")

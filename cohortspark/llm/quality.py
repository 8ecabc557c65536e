"""Quality scores of texts, from word vectors and a small network.

Word vectors come from random indexing.  Every word has a sparse random index
vector, and its own vector is the sum of those of its neighbours in the whole
corpus.  A text is the mean and the spread of its words' vectors, and how much
each is like the next ones.  A network of two layers turns that into a
probability, calibrated by a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.batches import offsets, text_slices
from cohortspark.llm.shingles import mixed

#: Words share this many rows of vectors, so the table has a fixed size (8 MB) for any vocabulary.
ROW_BITS, DIMENSIONS = 15, 64
#: Neighbours on each side that count, and entries of an index vector that aren't 0.
REACH, ENTRIES = 2, 2
#: Values that stand for a text.
POOLED = 2 * DIMENSIONS + REACH
SLICE_BYTES = 4_000_000

_RANDOM = np.random.default_rng(20260110)
_BYTE = _RANDOM.integers(0, 2**64, 256, np.uint64)
_PLACE = _RANDOM.integers(0, 2**64, 64, np.uint64) | np.uint64(1)
#: Kinds of bytes: white space 0, marks 1, letters and digits (with all beyond ASCII) 2.
_KIND = np.array([0 if chr(b).isspace() and b < 128 else 2 if chr(b).isalnum() or b >= 128 else 1 for b in range(256)], np.uint8)


def hashed_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and runs of marks, and where each text's start."""
    texts = pc.fill_null(texts.cast(pa.binary()), b"")
    at = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0]:at[-1]]
    at = at - at[0]
    kind = _KIND[data]
    begins = np.ones(len(data), bool)
    begins[1:] = kind[1:] != kind[:-1]
    begins[at[:-1][at[:-1] < len(data)]] = True
    begin = np.flatnonzero(begins)
    if not len(begin):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    place = np.arange(len(data)) - np.repeat(begin, np.diff(np.r_[begin, len(data)]))
    hashes = np.add.reduceat(_BYTE[data] * _PLACE[place & 63], begin)
    full = kind[begin] > 0
    return mixed(hashes[full]), np.searchsorted(begin[full], at)


def rows_of(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - ROW_BITS)).astype(np.int64)


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Unit vectors of all words of ``docs``, with the words' common direction
    taken out.  Each task sums the neighbours of its own texts."""
    shape = (1 << ROW_BITS, DIMENSIONS)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape[0] * DIMENSIONS)
        for part in text_slices(batches, "text", SLICE_BYTES):
            tokens, bounds = hashed_tokens(part.column("text"))
            text, row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), rows_of(tokens) * DIMENSIONS
            for step in range(1, REACH + 1):
                near = np.flatnonzero(text[step:] == text[:-step])
                for word, other in ((near, near + step), (near + step, near)):
                    for k in range(ENTRIES):  # other bits of the hash choose place and sign
                        bits = (tokens[other] >> np.uint64(8 * k)).astype(np.int64)
                        total += np.bincount(row[word] + (bits & (DIMENSIONS - 1)), 1 - 2.0 * (bits >> 6 & 1), len(total))
        sums = total.reshape(shape)
        full = np.flatnonzero(sums.any(axis=1))
        for a in range(0, len(full), 4096):
            own = full[a:a + 4096]
            yield pa.RecordBatch.from_pydict({"row": own, "sums": pa.array([x.tobytes() for x in sums[own].astype(np.int32)], pa.binary())})

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for b in batches:
            for row, x in zip(b.column("row").to_pylist(), b.column("sums").to_pylist()):
                total[row] = total.get(row, 0) + np.frombuffer(x, np.int32).astype(np.float64)
        yield pa.RecordBatch.from_pydict({"row": pa.array(total, pa.int64()),
                                          "sums": pa.array([x.astype(np.float32).tobytes() for x in total.values()], pa.binary())})

    table, kind = np.zeros(shape, np.float32), "row long, sums binary"
    found = docs.select(F.col(text_col).alias("text")).mapInArrow(neighbours, kind).repartition("row").mapInArrow(together, kind)
    for r in found.toLocalIterator():  # at most one row for each row of the table
        table[r["row"]] = np.frombuffer(r["sums"], np.float32)

    def unit(x: np.ndarray) -> np.ndarray:
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    table = unit(table)
    full = table.any(axis=1)
    if full.any():
        table[full] = unit(table[full] - table[full].mean(axis=0))
    return table


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the word vectors of each text, and their mean
    likeness to the next words' vectors.  Zeros without words."""
    tokens, bounds = hashed_tokens(texts)
    out = np.zeros((len(texts), POOLED), np.float32)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        own, n = vectors[rows_of(tokens)], np.diff(bounds)[full, None]
        mean = np.add.reduceat(own, bounds[full]) / n
        spread = np.sqrt(np.maximum(np.add.reduceat(own * own, bounds[full]) / n - mean * mean, 0))
        text, alike = np.repeat(np.arange(len(texts)), np.diff(bounds)), np.zeros((len(own), REACH), np.float32)
        for step in range(1, REACH + 1):
            near = np.flatnonzero(text[step:] == text[:-step])
            alike[near, step - 1] = np.einsum("ij,ij->i", own[near], own[near + step])
        out[full] = np.c_[mean, spread, np.add.reduceat(alike, bounds[full]) / n]
    return out


@dataclass
class QualityModel:
    """Word vectors, scaling of the pooled values, both layers and the temperature."""
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def margins(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.maximum((x - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2)[:, 0]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.margins(pooled(texts, self.vectors)) / self.temperature)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def log_loss(z: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, z) - y * z))


def trained(x: np.ndarray, y: np.ndarray, hidden: int, epochs: int, seed: int) -> list[np.ndarray]:
    """Both layers after Adam steps on batches of 64 rows."""
    random = np.random.default_rng(seed)
    layers = [random.normal(size=(x.shape[1], hidden)) * np.sqrt(2 / x.shape[1]), np.zeros(hidden),
              random.normal(size=(hidden, 1)) * np.sqrt(1 / hidden), np.full(1, np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))]
    first, second, t = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for epoch in range(epochs):
        for rows in np.array_split(random.permutation(len(x)), max(1, len(x) // 64)):
            w1, b1, w2, b2 = layers
            h = np.maximum(x[rows] @ w1 + b1, 0)
            error = (sigmoid(h @ w2 + b2) - y[rows, None]) / len(rows)
            back = error @ w2.T * (h > 0)
            t += 1
            for i, g in enumerate((x[rows].T @ back + 1e-4 * w1, back.sum(axis=0), h.T @ error + 1e-4 * w2, error.sum(axis=0))):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                layers[i] = layers[i] - 2e-3 * (1 - epoch / epochs) * (first[i] / (1 - 0.9**t)) / (np.sqrt(second[i] / (1 - 0.999**t)) + 1e-8)
    return layers


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        max_labelled: int = 20_000, hidden: int = 32, epochs: int = 30) -> QualityModel:
    """Learn word vectors from all texts of ``docs``, and the network from
    those that ``labels`` marks 0 or 1.

    Beyond ``max_labelled`` labelled ids, about that many are used, chosen by a
    hash.  A fifth of them is kept from the network and sets the temperature.
    Labels without id or value don't count, and several of one id count as their
    mean.  Without labelled texts every score is 0.5.
    """
    vectors = word_vectors(docs, text_col)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("y")).where(
        "id IS NOT NULL AND y IS NOT NULL").groupBy("id").agg(F.avg("y").alias("y"))
    share = min(1.0, max_labelled / max(known.count(), 1))
    sample = known.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) < F.lit(int(1e6 * share)))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(sample), "id")
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            x = pooled(part.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in x], pa.binary()), part.column("y"), part.column("test")], ["x", "y", "test"])

    found = rows.withColumn("test", F.pmod(F.xxhash64("id"), F.lit(5)) == 0).mapInArrow(
        values, "x binary, y double, test boolean").toPandas().sort_values(["x", "y"])
    if not len(found):
        return QualityModel(vectors, np.zeros(POOLED), np.ones(POOLED), [np.zeros((POOLED, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)])
    x, y, test = np.frombuffer(b"".join(found["x"]), np.float32).reshape(-1, POOLED), found["y"].to_numpy(), found["test"].to_numpy(bool)
    if test.all() or not test.any():
        test = np.zeros(len(y), bool)
    centre, scale = x[~test].mean(axis=0), x[~test].std(axis=0) + 1e-3
    model = QualityModel(vectors, centre, scale, trained((x[~test] - centre) / scale, y[~test], hidden, epochs, seed=1))
    if test.any():
        margins, choices = model.margins(x[test]), np.geomspace(0.25, 8, 101)
        model.temperature = float(min(choices, key=lambda t: log_loss(margins / t, y[test])))
    return model


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score``, the probability of label 1, for every row.

    Only the text counts.  Texts that are null or have no word share one score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(shared.value.probabilities(part.column("text")))], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(rate, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)

"""Stupid-backoff language model scores of a corpus by itself.

Texts become blocks of hashed words.  Every block sends its distinct n-grams
to the part of the count table that their hash belongs to; there the counts of
all blocks are summed, and each block gets the totals of its own n-grams back.
A document's own n-grams are taken off before it is scored, so a text is
judged by the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.batches import text_slices
from cohortspark.llm.shingles import SLICE_BYTES, hashed_words, mixed, word_bytes
from cohortspark.storage import free_shuffle_files, job_dir, write_table

#: Factor for each step back to a shorter n-gram.
BACKOFF = 0.4

#: Words of the longest n-grams.
LONGEST = 3

#: Words of the corpus for each part of the count table.
PART_WORDS = 2_000_000


def grams(words: np.ndarray, bounds: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For each length the hashes of the n-grams that the words end (0 where the
    text has too few words before), all distinct ones in order, and their counts."""
    place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
    found = [mixed(words, 11)]
    for before in range(1, LONGEST):
        longer = np.zeros(len(words), np.uint64)
        longer[1:] = mixed(found[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:], 11 + before)
        longer[place < before] = 0
        found.append(longer)
    return found, *np.unique(np.concatenate([x[x != 0] for x in found]), return_counts=True)


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Parts are ranges of hashes, so an ordered block's share of each is one run."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def packed(values: np.ndarray) -> bytes:
    """Integers with their first bytes side by side, then their second, and so on:
    the upper ones are mostly 0 and take no room."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True)


def integers(data: bytes, n: int, kind: type) -> np.ndarray:
    """The ``n`` integers that ``packed`` took."""
    width = np.dtype(kind).itemsize
    columns = np.frombuffer(pa.decompress(data, n * width, "zstd"), np.uint8).reshape(width, n)
    return np.ascontiguousarray(columns.T).view(kind).ravel()


def unpacked(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row["vocabulary"], np.uint64)[integers(row["words"], row["n_words"], np.uint32)], np.array(row["bounds"], np.int64)


def word_blocks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per slice of texts: ids, where each text's words start, and the words."""

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id = TaskContext.get().partitionId() << 32
        for part in text_slices(batches, "text", SLICE_BYTES):
            found = hashed_words(part.column("text"))
            vocabulary, words, n = np.unique(found.words, return_inverse=True, return_counts=True)
            frequent = np.argsort(-n, kind="stable")  # small numbers for frequent words take less room
            number = np.empty(len(n), np.uint32)
            number[frequent] = np.arange(len(n))
            yield pa.RecordBatch.from_pydict({
                "block": [block_id], "ids": [part.column("id").to_pylist()], "bounds": [found.bounds.tolist()],
                "n_words": [len(words)], "vocabulary": [vocabulary[frequent].tobytes()], "words": [packed(number[words])]})
            block_id += 1

    return docs.select(F.col(id_col).cast("long").alias("id"), word_bytes(F.col(text_col)).alias("text")).mapInArrow(
        block, "block long, ids array<long>, bounds array<long>, n_words long, vocabulary binary, words binary")


def corpus_counts(blocks: DataFrame, parts: int) -> DataFrame:
    """For each block and part the corpus counts of the block's n-grams, in order of their hashes."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            _, distinct, n = grams(*unpacked(row))
            n = n.astype(np.uint32)
            part = part_of(distinct, parts)
            at = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else np.zeros(0, np.int64)
            ends = np.r_[at[1:], len(part)]
            yield pa.RecordBatch.from_pydict({
                "part": part[at], "block": np.full(len(at), row["block"]), "size": ends - at,
                "hashes": pa.array([packed(np.diff(distinct[a:b], prepend=np.uint64(0))) for a, b in zip(at, ends)], pa.binary()),
                "n": pa.array([packed(n[a:b]) for a, b in zip(at, ends)], pa.binary())})

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in b.to_pylist()]
        for part in sorted({r["part"] for r in rows}):
            own = [r for r in rows if r["part"] == part]
            hashes = np.concatenate([np.cumsum(integers(r["hashes"], r["size"], np.uint64)) for r in own])
            distinct, number = np.unique(hashes, return_inverse=True)
            total = np.bincount(number, np.concatenate([integers(r["n"], r["size"], np.uint32) for r in own]), len(distinct))
            of_each = total.astype(np.uint64)[number]
            for r, end in zip(own, np.cumsum([r["size"] for r in own])):
                yield pa.RecordBatch.from_pydict({"block": [r["block"]], "part": [part], "size": [r["size"]],
                                                  "counts": [packed(of_each[end - r["size"]:end])]})

    return blocks.mapInArrow(ask, "part long, block long, size long, hashes binary, n binary").repartition(parts, "part").mapInArrow(
        answer, "block long, part long, size long, counts binary")


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_words: int = PART_WORDS,
                    work_dir: str | None = None) -> DataFrame:
    """Log score of every document under runs of up to three words of all others.

    A word scores count(triple) / count(the two words before); if no other
    document has the triple, ``BACKOFF`` times count(pair) / count(word before);
    if none has the pair, one more ``BACKOFF`` times count(word) / corpus size;
    if none has the word either, it counts as seen once, with one more
    ``BACKOFF``.  A text's first word has no pair, and its first two no triple.
    Words are runs of letters and digits in lower case.

    Returns ``id_col``, ``n_words``, ``log_score`` (the sum) and ``mean_score``
    (per word).  Texts that are null or have no word have a sum of 0 and no
    mean.  Copies of a text under several rows count for each other.  Other
    columns are not read.
    """
    base = job_dir(docs.sparkSession, "backoff", work_dir)
    blocks = write_table(word_blocks(docs, id_col, text_col), f"{base}/blocks")
    size = blocks.agg(F.sum("n_words")).first()[0] or 0
    counted = write_table(corpus_counts(blocks, 1 + size // part_words), f"{base}/counts")
    free_shuffle_files(docs.sparkSession)  # the n-grams sent for counting take three times as much disk as the blocks, which move next
    answers = counted.groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("part", "size", "counts"))).alias("answers"))  # one block's n-grams

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            words, bounds = unpacked(row)
            found, distinct, _ = grams(words, bounds)
            counts = np.concatenate([np.zeros(0, np.int64), *[integers(a["counts"], a["size"], np.uint64).astype(np.int64) for a in row["answers"] or []]])
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))

            def others(hashes: np.ndarray, where: np.ndarray) -> np.ndarray:
                """Counts without those of the text itself."""
                number = np.searchsorted(distinct, hashes[where])
                _, back, own = np.unique(text[where] * len(distinct) + number, return_inverse=True, return_counts=True)
                out = np.zeros(len(hashes), np.int64)
                out[where] = counts[number] - own[back]
                return out

            before = others(found[0], np.arange(len(words)))
            value = np.log(np.where(before > 0, before, BACKOFF) / max(size, 1))
            for hashes in found[1:]:
                where = np.flatnonzero(hashes)
                count = others(hashes, where)
                value[where] += np.log(BACKOFF)
                seen = np.flatnonzero(count > 0)
                value[seen] = np.log(count[seen] / np.maximum(before[seen - 1], count[seen]))
                before = count
            n = np.diff(bounds)
            total = np.bincount(text, value, len(n))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], pa.int64()), pa.array(n), pa.array(total), pa.array(total / np.maximum(n, 1), mask=n == 0)],
                ["id", "n_words", "log_score", "mean_score"])

    return blocks.join(answers, "block", "left").mapInArrow(
        score, "id long, n_words long, log_score double, mean_score double").withColumnRenamed("id", id_col)

"""Byte-level BPE encoding and decoding with NumPy matrices.

Spark deals out the texts.  A task cuts them into pre-tokens, keeps each
distinct one once, and merges all of a similar length together: one row of a
padded matrix per pre-token, one merge per row and round.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.batches import SpacedText, binary_rows, gathered, offsets, text_slices

#: Rank of a pair that doesn't merge.
NONE = np.int32(2**31 - 1)

#: Longer pre-tokens merge through a heap, as a matrix round would move all their bytes.
LONG_BYTES = 512

#: Bytes of text, or of ids, that a task handles at once.
SLICE_BYTES = 4_000_000

#: Cells of one matrix.
MATRIX_CELLS = 125_000

_CODERS: dict[str, BytePairCoder] = {}


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from the content of a rank file: a line for each
    token, its bytes in base 64 and its rank."""
    return {base64.b64decode(t): int(r) for t, r in (line.split() for line in content.splitlines() if line)}


class PairTable:
    """Merged id of each pair of ids that forms a token, found by hashing.

    An open-addressing table of 64-bit keys: all looked-up pairs probe together.
    """

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        keys = np.fromiter(pairs, np.int64, len(pairs))
        values = np.fromiter(pairs.values(), np.int32, len(pairs))
        self.bits = max(4, int(len(pairs) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NONE, np.int32)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[free]  # of several keys for a slot one stays
            placed = self.keys[slot] == keys
            self.values[slot[placed]] = values[placed]
            keys, values, slot = keys[~placed], values[~placed], (slot[~placed] + 1) & (1 << self.bits) - 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged ids; NONE where a pair doesn't merge or an id is negative."""
        keys = left.astype(np.int64) << 32 | right
        slot = self._slot(keys)
        held = self.keys[slot]
        out = np.where(held == keys, self.values[slot], NONE)
        open_ = np.flatnonzero((held != keys) & (held != -1))
        while len(open_):
            slot[open_] = slot[open_] + 1 & (1 << self.bits) - 1
            held = self.keys[slot[open_]]
            hit = held == keys[open_]
            out[open_[hit]] = self.values[slot[open_[hit]]]
            open_ = open_[~hit & (held != -1)]
        out[(left < 0) | (right < 0)] = NONE
        return out


class BytePairCoder:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        import regex

        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.pair = PairTable(ranks)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Merge every row of a matrix padded with -1: in each round a row's
        leftmost pair of the lowest rank becomes one id, and the ids after it
        move up.  Rows without such a pair leave the matrix."""
        done = ids.copy()
        rows = np.arange(len(ids))
        rank = self.pair(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while len(rows):
            at = rank.argmin(axis=1)
            merged = rank[np.arange(len(rows)), at]
            more = merged != NONE
            if not more.all():
                done[rows[~more], :ids.shape[1]] = ids[~more]
                done[rows[~more], ids.shape[1]:] = -1
                ids, rank, rows, at, merged = ids[more], rank[more], rows[more], at[more], merged[more]
                if not len(rows):
                    break
            n, width = ids.shape
            each = np.arange(n)
            ids[each, at] = merged
            after = np.arange(width - 1) > at[:, None]
            ids = np.where(after, ids[:, 1:], ids[:, :-1])  # one column less
            if width == 2:
                done[rows, :1], done[rows, 1:] = ids, -1
                break
            rank = np.where(after[:, :-1], rank[:, 1:], rank[:, :-1])
            for where in (at - 1, at):  # only the merged id's two pairs are new
                ok = (where >= 0) & (where < width - 2)
                r, c = each[ok], where[ok]
                rank[r, c] = self.pair(ids[r, c], ids[r, c + 1])
        return done

    def _merge_long(self, data: bytes) -> np.ndarray:
        """The same merges for one long pre-token, by a heap of its pairs."""
        ids = self.byte_ids[np.frombuffer(data, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        tokens, ranks = self.tokens, self.ranks

        def rank(i: int) -> int | None:
            return ranks.get(tokens[ids[i]] + tokens[ids[after[i]]]) if after[i] < len(ids) else None

        heap = [(r, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (r := rank(i)) is not None]
        heapq.heapify(heap)
        while heap:
            r, i, left, right = heapq.heappop(heap)
            j = after[i] if ids[i] == left else len(ids)
            if j >= len(ids) or ids[j] != right:
                continue  # one of the two has merged since
            ids[i], ids[j], after[i] = r, -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and (new := rank(k)) is not None:
                    heapq.heappush(heap, (new, k, ids[k], ids[after[k]]))
        out = np.array(ids, np.int32)
        return out[out >= 0]

    def pre_tokens(self, words: list[bytes]) -> list[bytes]:
        """The ids of each distinct pre-token, as 32-bit integers."""
        whole = [self.ranks.get(w, -1) for w in words]
        out = [np.uint32(r).tobytes() if r >= 0 else b"" for r in whole]
        left = np.array([i for i, r in enumerate(whole) if r < 0], np.int64)
        size = np.array([len(words[i]) for i in left], np.int64)
        for i in left[size > LONG_BYTES]:
            out[i] = self._merge_long(words[i]).astype(np.uint32).tobytes()
        left, size = left[size <= LONG_BYTES], size[size <= LONG_BYTES]
        by_size = np.argsort(size, kind="stable")
        left, size = left[by_size], size[by_size]
        while len(left):  # rows of like length share a matrix
            widest = size[0] + size[0] // 4
            n = min(int(np.searchsorted(size, widest, "right")), max(1, MATRIX_CELLS // int(widest)))
            some, width = left[:n], max(2, int(size[n - 1]))
            cells = np.frombuffer(b"".join(words[i].ljust(width, b"\0") for i in some), np.uint8)
            ids = self.byte_ids[cells].reshape(n, width)
            ids[np.arange(width) >= size[:n, None]] = -1
            merged = self._merge_rows(ids)
            lengths = (merged >= 0).sum(axis=1)
            data, at = merged[merged >= 0].astype(np.uint32).tobytes(), (offsets(lengths) * 4).tolist()
            for i, a, b in zip(some.tolist(), at, at[1:]):
                out[i] = data[a:b]
            left, size = left[n:], size[n:]
        return out

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the number of ids of each."""
        cut = SpacedText(texts)
        number: dict[str, int] = {}
        parts = [[number.setdefault(w, len(number)) for w in self.split(p)] for p in cut.pieces]
        coded = self.pre_tokens([w.encode() for w in number])
        pieces = [coded[p[0]] if len(p) == 1 else b"".join([coded[i] for i in p]) for p in parts]
        return gathered(pa.array(pieces, pa.binary()), cut)


def coder(content: bytes, pattern: str) -> BytePairCoder:
    """This worker's coder for the rank file and split pattern."""
    key = hashlib.sha256(content + pattern.encode()).hexdigest()
    if key not in _CODERS:
        _CODERS[key] = BytePairCoder(read_ranks(content), pattern)
    return _CODERS[key]


def encode_texts(docs: DataFrame, ranks: bytes, pattern: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: ``id_col`` and ``token_ids``, 32-bit
    little-endian integers in a binary cell.

    ``ranks``: content of a rank file.  ``pattern``: the split pattern.  A null
    or empty text has no ids.  Strings of special tokens are ordinary text.
    Each row stands alone, so repeated rows repeat; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(shared.value, pattern)
        for part in text_slices(batches, "text", SLICE_BYTES):
            ids, counts = own.texts(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("id"), binary_rows(ids, offsets(counts))], ["id", "token_ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, token_ids binary").withColumnRenamed("id", id_col)


def decode_tokens(tokens: DataFrame, ranks: bytes, pattern: str, id_col: str = "doc_id") -> DataFrame:
    """``encode_texts`` backwards: its columns and ``decoded``, the bytes of the text."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of = coder(shared.value, pattern).tokens.__getitem__
        for part in text_slices(batches, "token_ids", SLICE_BYTES):
            texts = [b"".join(map(tokens_of, np.frombuffer(cell.as_buffer(), "<u4").tolist())) if cell.is_valid else b""
                     for cell in part.column("token_ids")]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], ["id", "token_ids", "decoded"])

    rows = tokens.select(F.col(id_col).alias("id"), "token_ids")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"id {kind}, token_ids binary, decoded binary").withColumnRenamed("id", id_col)

"""Helpers for tasks that work on Arrow batches of texts.

Every function here sees one bounded slice of a partition at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a task handles at once.  A single longer text makes a slice of its own.
SLICE_BYTES = 24_000_000

#: White space as the tokenizers' patterns see it, and the ASCII separators that Python adds.
SPACE = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold about ``slice_bytes``."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // slice_bytes
        cuts = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip(np.r_[0, cuts], np.r_[cuts, batch.num_rows]):
            yield batch.slice(int(a), int(b - a))
            pa.default_memory_pool().release_unused()  # workers live on, and share a machine's memory


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start+1, ... of every span, one span after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    out = np.ones(total, np.int64)
    full = lengths > 0
    s, n, first = starts[full], lengths[full], (ends - lengths)[full]
    if total:
        out[0] = s[0]
        out[first[1:]] = s[1:] - s[:-1] - n[:-1] + 1
    return np.cumsum(out, out=out)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each item of the given length starts, and the total at the end."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def binary_rows(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary cell for each run of ``values`` between two bounds."""
    data = np.ascontiguousarray(values)
    at = bounds * data.itemsize
    if at[-1] < 2**31:
        return pa.Array.from_buffers(pa.binary(), len(at) - 1,
                                     [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)])
    view = memoryview(data).cast("B")
    return pa.array([view[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())


class SpacedText:
    """Texts cut at single spaces, with each distinct piece held once.

    A piece may be tokenised on its own when the pattern never matches across
    the space before it.  That holds for a space between two other characters.
    A text in which white space meets a cut stays whole, as one piece.

    ``pieces``: the distinct pieces; all but a text's first carry their space.
    ``codes``: for each text in turn the numbers of its pieces; ``bounds``:
    where each text's codes start.
    """

    def __init__(self, texts: pa.Array, keep_space: bool = True):
        texts = pc.fill_null(texts.cast(pa.string()), "")
        lists = pc.split_pattern(texts, " ")
        coded = lists.flatten().dictionary_encode()
        words = coded.dictionary
        codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        odd = pc.match_substring_regex(words, f"^{SPACE}|{SPACE}$|^$").to_numpy(zero_copy_only=False)
        first = offsets(counts)[:-1]
        self.pieces: list[str] = words.to_pylist()
        if keep_space:  # a text's first piece has no space before it
            heads = codes[first]
            again, at = np.unique(heads, return_inverse=True)
            bare = [self.pieces[i] for i in again]
            self.pieces = [" " + w for w in self.pieces]
            codes[first] = len(self.pieces) + at
            odd = np.concatenate([odd, odd[again]])
            self.pieces += bare
        whole = np.flatnonzero(np.bitwise_or.reduceat(odd[codes], first)) if odd.any() else []
        if len(whole):
            keep = np.ones(len(texts), bool)
            keep[whole] = False
            mask = np.repeat(keep, counts)
            mask[first[whole]] = True
            codes[first[whole]] = len(self.pieces) + np.arange(len(whole))
            codes, counts[whole] = codes[mask], 1
            self.pieces += texts.take(pa.array(whole)).to_pylist()
        self.codes, self.bounds = codes, offsets(counts)


def gathered(coded: pa.Array, cut: SpacedText) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit ids of all texts, and the number of ids of each, from the
    binary ids of each distinct piece."""
    run = coded.take(pa.array(cut.codes))
    at = np.frombuffer(run.buffers()[1], np.int32)[:len(run) + 1]
    data = run.buffers()[2]
    ids = np.frombuffer(data, np.uint32, at[-1] // 4) if data and at[-1] else np.zeros(0, np.uint32)
    return ids, np.diff(at[cut.bounds] // 4).astype(np.int64)

"""Token counts that follow edits without encoding the text anew.

A text's pre-tokens, cut at single spaces, are the leaves of a segment tree
that sums characters and tokens.  An edit finds its leaves by the character
sums.  Only they and one leaf on either side are encoded again, as the leaves
beyond start where no token can cross.  What was encoded is cut into leaves
anew, so leaves stay short however many edits meet in one place; then the sums
above them are renewed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.batches import SpacedText, binary_rows, offsets, spans, text_slices
from cohortspark.llm.byte_bpe import BytePairCoder, coder

SLICE_BYTES = 6_000_000

#: No token crosses into a single space between two other characters.
LEAF_START = re.compile(r"(?<=\S)(?= \S)")

#: Empty leaves that are put in where an edit needs more leaves than it replaces.
SPARE_LEAVES = 32


def leaf_sums(own: BytePairCoder, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Cut each text into leaves: (characters, tokens) of all leaves, and where each text's start."""
    number: dict[str, int] = {}
    cut = [LEAF_START.split(t) for t in texts]
    parts = [[number.setdefault(w, len(number)) for w in own.split(leaf)] for leaves in cut for leaf in leaves]
    size = [len(ids) // 4 for ids in own.pre_tokens([w.encode() for w in number])]
    chars = [len(leaf) for leaves in cut for leaf in leaves]
    sums = np.array([chars, [sum([size[i] for i in ws]) for ws in parts]], np.int64).T
    return sums, offsets(np.array([len(leaves) for leaves in cut], np.int64))


class TokenTree:
    """Sums of characters and tokens over the leaves: node i has the children
    2i and 2i + 1, and the leaves are the last nodes."""

    def __init__(self, leaves: np.ndarray):
        self.n = len(leaves)
        self.size = 1 << max(0, self.n - 1).bit_length()
        self.sums = np.zeros((2 * self.size, 2), np.int64)
        self.sums[self.size:self.size + self.n] = leaves
        level = self.size
        while level > 1:
            self.sums[level // 2:level] = self.sums[level:2 * level].reshape(-1, 2, 2).sum(axis=1)
            level //= 2

    @property
    def leaves(self) -> np.ndarray:
        return self.sums[self.size:self.size + self.n]

    def find(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and the first character of that leaf."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if char >= start + self.sums[node, 0] and self.sums[node + 1, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.size, start

    def replace(self, first: int, last: int, new: np.ndarray) -> None:
        """Put other leaves in place of those from ``first`` to ``last``, and renew the sums above."""
        while last - first + 1 < len(new) and last + 1 < self.n and not self.leaves[last + 1, 0]:
            last += 1  # an empty leaf takes one more
        if last - first + 1 < len(new):
            spare = np.zeros((SPARE_LEAVES, 2), np.int64)
            self.__init__(np.concatenate([self.leaves[:first], new, spare, self.leaves[last + 1:]]))
            return
        a, b = self.size + first, self.size + last
        self.sums[a:b + 1] = 0
        self.sums[a:a + len(new)] = new
        while a > 1:
            a, b = a // 2, b // 2
            self.sums[a:b + 1] = self.sums[2 * a:2 * b + 2].reshape(-1, 2, 2).sum(axis=1)


def touched(tree: TokenTree, text: str, start: int, end: int, new: str) -> tuple[str, int, int, str]:
    """Replace characters ``start`` to ``end`` of the text by ``new``.  Returns
    the edited text, the first and last leaf to encode again, and their new text."""
    start = min(max(start, 0), len(text))
    end = min(max(end, start), len(text))
    first, a = tree.find(start)
    last, b = tree.find(max(start, end - 1))
    b += int(tree.leaves[last, 0])
    if a > 0:  # one leaf of context before; empty leaves hold no text
        first, a = tree.find(a - 1)
    if b < len(text):
        last, b = tree.find(b)
        b += int(tree.leaves[last, 0])
    return text[:start] + new + text[end:], first, last, text[a:start] + new + text[end:b]


def token_trees(docs: DataFrame, ranks: bytes, pattern: str, id_col: str = "doc_id", text_col: str = "text",
                edits_col: str | None = None) -> DataFrame:
    """The tree of every text: id, text, leaves (32-bit pairs of characters and
    tokens in a binary cell), n_tokens; with ``edits_col`` also edits.

    A null text counts as empty.  Each row stands alone; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(shared.value, pattern)
        for part in text_slices(batches, "text", SLICE_BYTES):
            cut = SpacedText(part.column("text"))
            leaf, at = leaf_sums(own, cut.pieces)
            inner = np.diff(at)[cut.codes]  # a piece with odd white space may hold several leaves
            bounds = offsets(inner)[cut.bounds]
            pairs = leaf.astype(np.uint32)[spans(at[cut.codes], inner)]
            total = np.add.reduceat(pairs[:, 1], bounds[:-1], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, binary_rows(pairs.view(np.uint64).ravel(), bounds), pa.array(total)],
                [*part.schema.names, "leaves", "n_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       *([F.col(edits_col).alias("edits")] if edits_col else []))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(build, f"{kinds}, leaves binary, n_tokens long")


def edit_trees(trees: DataFrame, ranks: bytes, pattern: str) -> DataFrame:
    """Apply ``edits``, an array of (start, end, new), to trees in turn.

    Positions count characters of the text as the edits before left it; those
    beyond the text mean its end.  Null edits and null new texts change nothing
    and delete.  Returns the columns of ``token_trees`` for the edited texts,
    with ``n_before``, the tokens before, and ``n_encoded``, the characters
    that were encoded again.
    """
    shared = trees.sparkSession.sparkContext.broadcast(ranks)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(shared.value, pattern)
        for part in text_slices(batches, "text", SLICE_BYTES):
            rows = part.to_pylist()
            trees = [TokenTree(np.frombuffer(row["leaves"], np.uint32).reshape(-1, 2)) for row in rows]
            texts, encoded = [row["text"] for row in rows], [0] * len(rows)
            for turn in range(max(len(row["edits"] or []) for row in rows)):  # all texts' next edits are encoded together
                some = [i for i, row in enumerate(rows) if turn < len(row["edits"] or [])]
                regions = []
                for i in some:
                    e = rows[i]["edits"][turn]
                    texts[i], *region = touched(trees[i], texts[i], e["start"], e["end"], e["new"] or "")
                    regions.append(region)
                sums, at = leaf_sums(own, [new for *_, new in regions])
                for i, (first, last, new), a, b in zip(some, regions, at, at[1:]):
                    trees[i].replace(first, last, sums[a:b])
                    encoded[i] += len(new)
            out = []
            for row, tree, text, n in zip(rows, trees, texts, encoded):
                leaves = tree.leaves[tree.leaves[:, 0] > 0] if text else tree.leaves[:1]
                out.append((row["id"], text, leaves.astype(np.uint32).tobytes(), int(tree.sums[1, 1]), row["n_tokens"], n))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.string(), pa.binary(), *[pa.int64()] * 3))],
                ["id", "text", "leaves", "n_tokens", "n_before", "n_encoded"])

    return trees.select("id", "text", "leaves", "n_tokens", "edits").mapInArrow(
        edit, "id long, text string, leaves binary, n_tokens long, n_before long, n_encoded long")

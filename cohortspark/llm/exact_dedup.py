"""Exact deduplication by Grace hashing over complete texts.

Texts are dealt to buckets by a hash, and each bucket is settled by one task
with a table that compares complete contents.  A table takes a bounded number
of bytes.  What no longer fits goes to a spill table in the shared folder and
is dealt again by another hash, until everything is settled.
"""

from __future__ import annotations

from collections.abc import Iterator

import hashlib

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.batches import text_slices
from cohortspark.storage import job_dir

#: Bytes of distinct texts in one task's table.
TABLE_BYTES = 48_000_000

#: Document ids in one row of a group's members.
MEMBERS = 50_000

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


class ContentTable:
    """An open-addressing hash table of texts.

    ``entry`` gives a text's number: that of the equal text already held, or a
    new one.  Texts are equal if all their bytes are.
    """

    def __init__(self) -> None:
        self.slots = [-1] * 1024
        self.hashes: list[int] = []
        self.texts: list[bytes] = []
        self.bytes = 0

    def _find(self, text: bytes, hash_: int) -> int:
        """The slot that holds the text, or the free one where it belongs."""
        mask = len(self.slots) - 1
        at = hash_ & mask
        while (e := self.slots[at]) >= 0 and (self.hashes[e] != hash_ or self.texts[e] != text):
            at = at + 1 & mask
        return at

    def entry(self, text: bytes, hash_: int, most_bytes: float = float("inf")) -> int:
        """The text's number, or -1 if it is new and doesn't fit.  An empty
        table takes any text."""
        at = self._find(text, hash_)
        if self.slots[at] >= 0:
            return self.slots[at]
        if self.texts and self.bytes + len(text) > most_bytes:
            return -1
        self.slots[at] = len(self.texts)
        self.hashes.append(hash_)
        self.texts.append(text)
        self.bytes += len(text) + 64
        if 2 * len(self.texts) > len(self.slots):
            mask = 2 * len(self.slots) - 1
            self.slots = [-1] * (mask + 1)
            for e, h in enumerate(self.hashes):
                at = h & mask
                while self.slots[at] >= 0:
                    at = at + 1 & mask
                self.slots[at] = e
        return len(self.texts) - 1


def _combine(table_bytes: int):
    """Merge the equal texts that one task reads, so that a text with very many
    copies reaches its bucket in a few rows."""
    schema = pa.schema([("part", pa.int64()), ("hash", pa.int64()), ("text", pa.binary()), ("n_bytes", pa.int64()),
                        ("top", pa.int64()), ("n", pa.int64()), ("members", pa.list_(pa.int64()))])

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        table, members = ContentTable(), []

        def rows() -> Iterator[pa.RecordBatch]:
            nonlocal number
            step = max(1, len(members) * 8_000_000 // max(1, table.bytes))
            for a in range(0, len(members), step):
                out = []
                for e in range(a, min(a + step, len(members))):
                    ids, text = members[e], table.texts[e]
                    for i in range(0, len(ids), MEMBERS):
                        some = ids[i:i + MEMBERS]
                        signed = table.hashes[e] - (table.hashes[e] >> 63 << 64)
                        top = max((x for x in some if x is not None), default=None)
                        out.append((number, signed, text, len(text), top, len(some), some))
                        number += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)

        for part in text_slices(batches, "text", 8_000_000):
            for id_, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist()):
                text = (text or b"").translate(LOWER)
                hash_ = xxhash.xxh3_64_intdigest(text)
                e = table.entry(text, hash_, table_bytes)
                if e < 0:
                    yield from rows()
                    table, members = ContentTable(), []
                    e = table.entry(text, hash_)
                if e == len(members):
                    members.append([])
                members[e].append(id_)
        yield from rows()

    return combine


def _settle(table_bytes: int):
    """Group a bucket's rows by content.  Rows of texts beyond the table's
    bytes pass through with their text; all rows of a text fare alike, as a
    text that the full table lacks has not been in it before."""
    done = pa.schema([("part", pa.int64()), ("hash", pa.int64()), ("text", pa.binary()), ("n_bytes", pa.int64()),
                      ("top", pa.int64()), ("n", pa.int64()), ("sha256", pa.string())])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, parts, tops, sizes, full = ContentTable(), [], [], [], False
        for batch in text_slices(batches, "text", 8_000_000):
            spilled = []
            columns = [batch.column(c).to_pylist() for c in ("part", "hash", "text", "top", "n")]
            for i, (part, hash_, text, top, n) in enumerate(zip(*columns)):
                e = table.entry(text, hash_ & 2**64 - 1, 0 if full else table_bytes)
                if e < 0:
                    full = True
                    spilled.append(i)
                    continue
                if e == len(parts):
                    parts.append([])
                    tops.append(None)
                    sizes.append(0)
                parts[e].append(part)
                tops[e] = max((x for x in (tops[e], top) if x is not None), default=None)
                sizes[e] += n
            if spilled:
                some = batch.take(pa.array(spilled))
                yield pa.RecordBatch.from_arrays([*some.columns, pa.nulls(len(spilled), pa.string())], schema=done)
        for a in range(0, len(parts), 10_000):
            rows = [(part, None, None, None, tops[e], sizes[e], digest)
                    for e in range(a, min(a + 10_000, len(parts)))
                    for digest in [hashlib.sha256(table.texts[e]).hexdigest()] for part in parts[e]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), done.types)], schema=done)

    return settle


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 table_bytes: int = TABLE_BYTES, work_dir: str | None = None) -> DataFrame:
    """Group documents with equal texts; equal means identical after
    lower-casing A-Z only.

    One row per input row: ``id_col``, ``keep_id`` (the largest id of the
    group, whose row stays), ``group_size``, ``kept``, ``text_sha256`` of the
    lower-cased text.  A null text counts as empty.  A row without an id can
    stay only in a group without any; repeated ids with equal texts share
    their verdict.  Other columns are not read.
    """
    base = job_dir(docs.sparkSession, "exact_dedup", work_dir)
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    rows.mapInArrow(_combine(table_bytes), "part long, hash long, text binary, n_bytes long, top long, n long, "
                    "members array<long>").write.option("compression", "zstd").parquet(f"{base}/parts")
    parts = spark.read.parquet(f"{base}/parts")
    pending, level, settled = parts.drop("members"), 0, []
    while True:
        size = pending.agg(F.sum("n_bytes")).first()[0] or 0
        dealt = pending.repartition(1 + 2 * size // table_bytes, F.xxhash64("hash", F.lit(level)))
        path = f"{base}/level-{level}"
        dealt.mapInArrow(_settle(table_bytes), "part long, hash long, text binary, n_bytes long, top long, n long, "
                         "sha256 string").write.option("compression", "zstd").parquet(path)
        done = spark.read.parquet(path)
        settled.append(done.where("text IS NULL").select("part", "top", "n", "sha256"))
        pending = done.where("text IS NOT NULL").drop("sha256")
        if pending.isEmpty():
            break
        level += 1
    groups = settled[0]
    for more in settled[1:]:
        groups = groups.unionByName(more)
    return (parts.select("part", "members").join(groups, "part")
            .select(F.explode("members").alias(id_col), F.col("top").alias("keep_id"), F.col("n").alias("group_size"),
                    F.col("sha256").alias("text_sha256"))
            .select(id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))

"""Token ids of a corpus as flat binary files that training jobs map into memory.

A folder holds numbered shards in ascending document order.  Each shard has
three files of little-endian integers:

- ``NAME.ids``: the ids of its documents, one after the other (unsigned, 16
  bits if the vocabulary fits, else 32);
- ``NAME.offsets``: 64-bit, where each document starts in the shard, and the end;
- ``NAME.docs``: 64-bit document ids, the lowest possible number for a row without one.

The table ``manifest`` beside them holds each shard's base: the number of ids
in all shards before it, so base + offset is a document's place in the corpus.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import accumulate, islice
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.batches import SpacedText, binary_rows, gathered, text_slices

#: Words whose ids a worker remembers between slices: the first it meets, so the common ones.
CACHE_WORDS = 400_000

#: Words that are encoded as one string.
JOINED_WORDS = 256

#: Stands for a missing document id in the files.
NO_ID = -2**63

_ENCODERS: dict[str, WordEncoder] = {}


class WordEncoder:
    """Encodes distinct words with a tokenizer that drops white space.

    Such a tokenizer treats words one by one, so a word has the same ids in
    every text.  Words of letters only are encoded many at a time; the tokens
    that end a word tell where each stops.  Groups where the ends don't match
    the words are encoded word by word.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}

    def _encode(self, words: list[str]) -> list[bytes]:
        groups = [words[i:i + JOINED_WORDS] for i in range(0, len(words), JOINED_WORDS)]
        out: list[bytes] = []
        joined = self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)
        for group, encoding in zip(groups, joined):
            ids = np.array(encoding.ids, np.uint32)
            stops = np.flatnonzero(self.ends[ids]) + 1
            if len(stops) == len(group) and stops[-1] == len(ids):
                data, at = ids.tobytes(), [0, *(stops * 4).tolist()]
                out += [data[a:b] for a, b in zip(at, at[1:])]
            else:
                out += [np.array(e.ids, np.uint32).tobytes()
                        for e in self.tokenizer.encode_batch_fast(group, add_special_tokens=False)]
        return out

    def words(self, words: list[str]) -> pa.Array:
        """The ids of each word as a binary cell of 32-bit integers."""
        new = [w for w in words if w not in self.known]
        plain = [w for w in new if w.isalpha()]
        other = [w for w in new if not w.isalpha()]
        coded = dict(zip(plain, self._encode(plain)))
        coded.update(zip(other, (np.array(e.ids, np.uint32).tobytes() for e in
                                 self.tokenizer.encode_batch_fast(other, add_special_tokens=False))))
        out = [coded.get(w) or self.known.get(w, b"") for w in words]
        self.known.update(islice(coded.items(), max(0, CACHE_WORDS - len(self.known))))
        return pa.array(out, pa.binary())

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the number of ids of each."""
        cut = SpacedText(texts, keep_space=False)
        # "word," is a word and a mark, which the tokenizer parts in any case
        pieces = pc.ascii_lower(pa.array(cut.pieces, pa.string()))
        parts = pc.extract_regex(pieces, r"^(?P<word>\pL+)(?P<mark>[\pP\pS]+)$")
        stems = pc.if_else(parts.is_valid(), pc.struct_field(parts, "word"), pieces).dictionary_encode()
        marks = pc.fill_null(pc.struct_field(parts, "mark"), "").dictionary_encode()
        coded = pc.binary_join_element_wise(
            self.words(stems.dictionary.to_pylist()).take(stems.indices),
            self.words(marks.dictionary.to_pylist()).take(marks.indices), b"")
        return gathered(coded, cut)


def word_encoder(tokenizer_json: str) -> WordEncoder:
    """This worker's encoder for the tokenizer."""
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(tokenizer_json)
    return _ENCODERS[key]


def mounted(path: str) -> str:
    """The file-system path of a folder that all machines mount."""
    url = urlparse(path)
    if url.scheme not in ("", "file"):
        raise ValueError(f"token files are mapped into memory, so {path} must be a mounted folder")
    return url.path


def write_token_files(docs: DataFrame, tokenizer_json: str, out_dir: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode ``docs`` and write their ids in ascending order of ``id_col``.

    ``tokenizer_json``: content of a tokenizer file whose tokenizer drops white
    space.  ``end_id`` follows each document.  ``out_dir`` must be new and
    mounted on all machines.  A null text counts as empty and has the end id
    only; repeated document ids stay apart; no rows give an empty manifest.
    Rows without an id come last.  Other columns are not read.

    Documents are dealt by ranges of their ids; each task writes one shard and
    renames its files when complete, so a task that runs again replaces them.
    Returns the manifest: shard, first_id, documents, tokens, base, bits.
    """
    spark = docs.sparkSession
    folder = mounted(out_dir)
    os.makedirs(folder, exist_ok=True)
    shared = spark.sparkContext.broadcast(tokenizer_json)
    bits = 16 if max(json.loads(tokenizer_json)["model"]["vocab"].values(), default=0) < 2**16 > end_id else 32

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        task = TaskContext.get()
        shard = task.partitionId()
        name = os.path.join(folder, f"shard-{shard:06d}")
        kinds = ("ids", "offsets", "docs")
        drafts = [f"{name}.{kind}.{task.taskAttemptId()}" for kind in kinds]
        total, n, first = 0, 0, None
        files = [open(d, "wb") for d in drafts]
        try:
            np.zeros(1, "<i8").tofile(files[1])
            for part in text_slices(batches, "text"):
                ids, counts = encoder.texts(part.column("text"))
                ends = np.cumsum(counts)
                ids = np.insert(ids.astype(f"<u{bits // 8}"), ends, end_id)
                ids.tofile(files[0])
                (total + ends + np.arange(1, len(ends) + 1)).astype("<i8").tofile(files[1])
                docs_here = pc.fill_null(part.column("id"), NO_ID).to_numpy(zero_copy_only=False).astype("<i8")
                docs_here.tofile(files[2])
                first = int(docs_here[0]) if first is None else first
                total, n = total + len(ids), n + len(docs_here)
        finally:
            for f in files:
                f.close()
            if not n:
                for d in drafts:
                    os.remove(d)
        if n:
            for d, kind in zip(drafts, kinds):
                os.replace(d, f"{name}.{kind}")
            yield pa.RecordBatch.from_pydict({"shard": [shard], "first_id": [first], "documents": [n], "tokens": [total]})

    shards = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
              .repartitionByRange(F.asc_nulls_last("id")).sortWithinPartitions(F.asc_nulls_last("id"))
              .mapInArrow(write, "shard long, first_id long, documents long, tokens long"))
    rows = sorted(shards.collect(), key=lambda r: r.shard)  # one small row for each file
    bases = [0, *accumulate(r.tokens for r in rows)]
    manifest = spark.createDataFrame(
        [(*r, base, bits) for r, base in zip(rows, bases)],
        "shard long, first_id long, documents long, tokens long, base long, bits int")
    manifest.coalesce(1).write.parquet(f"{out_dir}/manifest")
    return spark.read.parquet(f"{out_dir}/manifest")


def read_token_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read token files back: doc_id (null if it had none), start, n_tokens, token_ids (32-bit little-endian).

    ``start`` counts the ids of all documents before this one.  Tasks map the
    files of their shards and copy out a bounded run of documents at a time.
    """
    folder = mounted(out_dir)
    manifest = spark.read.parquet(f"{out_dir}/manifest")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            name = os.path.join(folder, f"shard-{row['shard']:06d}")
            ids = np.memmap(f"{name}.ids", f"<u{row['bits'] // 8}", "r")
            at = np.memmap(f"{name}.offsets", "<i8", "r")
            docs = np.memmap(f"{name}.docs", "<i8", "r")
            a = 0
            while a < len(docs):
                b = max(a + 1, int(np.searchsorted(at, at[a] + 2**22, "right")) - 1)
                bounds = np.asarray(at[a:b + 1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[a:b], mask=docs[a:b] == NO_ID), pa.array(bounds[:-1] + row["base"]), pa.array(np.diff(bounds)),
                     binary_rows(ids[bounds[0]:bounds[-1]].astype("<u4"), bounds - bounds[0])],
                    ["doc_id", "start", "n_tokens", "token_ids"])
                a = b

    shards = max(1, manifest.count())
    return manifest.repartition(shards).mapInArrow(
        read, "doc_id long, start long, n_tokens long, token_ids binary")

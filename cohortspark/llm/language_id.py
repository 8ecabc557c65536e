"""Language of texts and of the spans in mixed ones.

A word's script narrows the languages it may be in, and its letter triples
score each of them.  The Viterbi path over a text's words, with a penalty for
each change of language, labels the spans.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.batches import offsets, text_slices

#: Code points of the scripts, first and last; letters elsewhere share one more script.
SCRIPTS = [
    ("Latin", 0x0041, 0x024F), ("Latin", 0x1E00, 0x1EFF), ("Greek", 0x0370, 0x03FF), ("Greek", 0x1F00, 0x1FFF),
    ("Cyrillic", 0x0400, 0x052F), ("Armenian", 0x0530, 0x058F), ("Hebrew", 0x0590, 0x05FF), ("Arabic", 0x0600, 0x077F),
    ("Devanagari", 0x0900, 0x097F), ("Bengali", 0x0980, 0x09FF), ("Tamil", 0x0B80, 0x0BFF), ("Telugu", 0x0C00, 0x0C7F),
    ("Thai", 0x0E00, 0x0E7F), ("Georgian", 0x10A0, 0x10FF), ("Hangul", 0x1100, 0x11FF), ("Hangul", 0xAC00, 0xD7AF),
    ("Kana", 0x3040, 0x30FF), ("Han", 0x3400, 0x4DBF), ("Han", 0x4E00, 0x9FFF),
]
SCRIPT_NAMES = ["none", *dict.fromkeys(name for name, _, _ in SCRIPTS), "other"]

#: Letter triples are counted by a hash of so many bits.
BITS = 16

#: Share of a language's letters from which a script counts as one of its own.
SCRIPT_SHARE = 0.01

#: Characters that a task scores at once.
SLICE_BYTES = 3_000_000


@cache
def characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each code point: its script (0: not in a word), whether it is a letter, its lower case."""
    script, letter = np.zeros(0x110000, np.uint8), np.zeros(0x110000, bool)
    lower = np.arange(0x110000, dtype=np.uint32)
    for c in range(0x110000):
        kind = unicodedata.category(chr(c))[0]
        if kind in "LM":
            script[c], letter[c] = len(SCRIPT_NAMES) - 1, kind == "L"
            if len(small := chr(c).lower()) == 1:
                lower[c] = ord(small)
    for name, first, last in SCRIPTS:
        own = script[first:last + 1]
        own[own > 0] = SCRIPT_NAMES.index(name)
    return script, letter, lower


@dataclass
class Words:
    """The words of some texts, one after the other."""
    text: np.ndarray      # number of the text
    begin: np.ndarray     # first character within the text
    length: np.ndarray
    script: np.ndarray
    at: np.ndarray        # where the word's triples start
    triples: np.ndarray   # hashed, one for each letter
    letters: np.ndarray   # of each text: letters in the strict sense


def words_of(texts: list[str | None]) -> Words:
    """Words are runs of letters and their marks; triples hold the word's ends."""
    script_of, letter_of, lower_of = characters()
    first = offsets(np.array([len(t or "") + 1 for t in texts], np.int64))
    points = np.frombuffer("".join(f"{t or ''}\n" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    script = script_of[points]
    inside = np.concatenate([[False], script > 0, [False]])
    change = np.flatnonzero(inside[1:] != inside[:-1])
    begin, end = change[::2], change[1::2]
    small = np.where(script > 0, lower_of[points], 0).astype(np.uint32)
    mixed = small * np.uint32(0x9E3779B1)
    mixed[1:] += small[:-1] * np.uint32(0x85EBCA77)
    mixed[:-1] += small[1:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    text = np.searchsorted(first, begin, "right") - 1
    letters = np.add.reduceat(letter_of[points], first[:-1], dtype=np.int64) if len(texts) else np.zeros(0, np.int64)
    return Words(text, begin - first[text], end - begin, script[begin], offsets(end - begin)[:-1],
                 (mixed >> np.uint32(32 - BITS))[script > 0], letters)


@dataclass
class LanguageModel:
    """``scores``: log probability of each hashed triple, by language;
    ``scripts``: which languages use a script."""
    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray
    switch_penalty: float

    def word_scores(self, words: Words) -> np.ndarray:
        out = np.empty((len(words.at), len(self.languages)), np.float32)
        for i, table in enumerate(self.scores):
            out[:, i] = np.add.reduceat(table[words.triples], words.at) if len(words.at) else 0
        allowed = self.scripts[words.script]
        out[~allowed & allowed.any(axis=1)[:, None]] -= 1e4
        return out

    def path(self, scores: np.ndarray, text: np.ndarray) -> np.ndarray:
        """The best language of every word.  All texts advance word by word together."""
        starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]]) if len(text) else np.zeros(0, np.int64)
        count = np.diff(np.r_[starts, len(text)])
        order = np.argsort(-count, kind="stable")
        starts, count = starts[order], count[order]
        active = np.searchsorted(-count, -np.arange(count[0] if len(count) else 0), "left")
        label = np.zeros(len(text), np.int64)
        source = np.zeros(len(text), np.int64)        # the best language one word before
        moved = np.zeros(scores.shape, bool)          # whether the path came from there
        total = scores[starts].astype(np.float64)
        for t in range(1, len(active)):
            n = active[t]
            own, at = total[:n], starts[:n] + t
            best = own.argmax(axis=1)
            change = own[np.arange(n), best][:, None] - self.switch_penalty
            moved[at] = switch = own < change
            source[at] = best
            total[:n] = np.where(switch, change, own) + scores[at]
        now = total.argmax(axis=1)
        for t in range(len(active) - 1, -1, -1):
            n = active[t]
            at = starts[:n] + t
            label[at] = here = now[:n]
            now[:n] = np.where(moved[at, here], source[at], here)
        return label


def held_out(id_col: str) -> Column:
    """The quarter of the documents that no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def fit(docs: DataFrame, per_language: int = 2000, switch_penalty: float = 12.0, id_col: str = "doc_id",
        text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from the labelled rows of ``docs``.

    About ``per_language`` documents of each language, chosen by a hash of
    their ids, count with their whole texts.  Rows without text or label don't.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r[0]: r[1] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, 1 << BITS), np.float32), np.zeros((len(SCRIPT_NAMES), 0), bool), switch_penalty)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, per_language / n)])
    some = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1e6 < F.try_element_at(share, F.col("lang")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            langs = part.column("lang").dictionary_encode()
            of = langs.indices.to_numpy()
            words = words_of(part.column("text").to_pylist())
            lang = of[words.text]
            key = np.repeat(lang, words.length) * 2**20 + words.triples
            key = np.concatenate([key, np.repeat(lang * 2**20 + 2**BITS + words.script, words.length)])
            key, n = np.unique(key, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(key >> 20)), pa.array((key & 2**20 - 1).astype(np.int32)), pa.array(n)],
                ["lang", "feature", "n"])

    features = some.mapInArrow(count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    found = features.toPandas()  # at most one row for each language and hash
    table = np.zeros((len(languages), 2**BITS + len(SCRIPT_NAMES)))
    table[found["lang"].map(languages.index).to_numpy(int), found["feature"].to_numpy()] = found["n"]
    triples, scripts = table[:, :2**BITS] + 0.05, table[:, 2**BITS:]
    return LanguageModel(languages, np.log(triples / triples.sum(axis=1, keepdims=True)).astype(np.float32),
                         (scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=1, keepdims=True))).T, switch_penalty)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Languages of every text, from its text alone.

    ``id_col``; ``lang_pred``: the language of most word characters; ``score``:
    their share; ``spans``: array of (lang, start, end) in characters, from a
    span's first word to its last.  A text that is null or has no letter is
    ``und`` with score 0 and no spans, as are all texts for a model without
    languages.  Each row stands alone; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = pa.array([*own.languages, "und"], pa.string())
        for part in text_slices(batches, "text", SLICE_BYTES):
            n, k = part.num_rows, len(own.languages)
            words = words_of(part.column("text").to_pylist())
            if k:
                lang = own.path(own.word_scores(words), words.text)
                size = np.bincount(words.text * k + lang, words.length, n * k).reshape(n, k)
                pred, total = size.argmax(axis=1), size.sum(axis=1)
                known = words.letters > 0
                pred = np.where(known, pred, k)
                score = np.where(known, size.max(axis=1) / np.maximum(total, 1), 0.0)
                new = np.r_[True, (lang[1:] != lang[:-1]) | (words.text[1:] != words.text[:-1])] if len(lang) else []
                head = np.flatnonzero(np.asarray(new, bool) & known[words.text])
                last = np.r_[np.flatnonzero(new)[1:], len(lang)][known[words.text[np.flatnonzero(new)]]] - 1
            else:
                pred, score, head, last, lang = np.zeros(n, int), np.zeros(n), np.zeros(0, int), np.zeros(0, int), np.zeros(0, int)
            cells = pa.StructArray.from_arrays(
                [names.take(pa.array(lang[head])), pa.array(words.begin[head].astype(np.int32)),
                 pa.array((words.begin + words.length)[last].astype(np.int32))], fields=list(span))
            at = offsets(np.bincount(words.text[head], minlength=n)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), names.take(pa.array(pred)), pa.array(score), pa.ListArray.from_arrays(pa.array(at), cells)],
                ["id", "lang_pred", "score", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(label, f"id {kind}, lang_pred string, score double, "
                           "spans array<struct<lang:string,start:int,end:int>>").withColumnRenamed("id", id_col)

"""Groups of near-duplicate texts by weighted minwise hashing with darts.

A text is a weighted set of five-word shingles; a shingle's weight is how often
it occurs.  Hashed darts fall on the plane of weight and rank above every
shingle.  A text owns the darts below its weights, and for each coordinate of
its signature keeps the one of lowest rank.  Two texts agree in a coordinate as
often as their weighted Jaccard similarity says.  Few darts are looked at: only
ranks low enough that all coordinates are likely to be hit.

Bands of the signatures bring similar texts together.  In each band's bucket
all texts are compared with a leader, and those that this leaves apart only with
texts that they can still resemble.  So a bucket needs no list of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.batches import binary_rows, offsets, text_slices
from cohortspark.llm.components import connected_components
from cohortspark.llm.shingles import SLICE_BYTES, hashed_words, mixed, runs, word_bytes
from cohortspark.storage import free_shuffle_files, job_dir, write_table

WORDS = 5
SIMILARITY = 0.8
#: At the similarity of 0.8, 24 bands of 6 coordinates miss one pair in 1,400; at 0.85, one in 80,000.
BANDS, ROWS = 24, 6


def occurrences(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One element per unit of weight: a shingle's first, second, ... occurrence
    in its text.  Texts' weighted similarity is the plain one of these sets."""
    shingles = shingles.copy()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[bounds[:-1][bounds[:-1] < len(new)]] = True
    first = np.flatnonzero(new)
    number = np.arange(len(shingles)) - np.repeat(first, np.diff(np.r_[first, len(shingles)]))
    return mixed(shingles + number.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def signatures(elements: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """For each text and coordinate the dart of lowest rank above its elements.

    Above one element, darts follow each other at exponential distances.  Ranks
    are searched up to a limit at which about size * (log(size) + 2) darts are
    expected, and further for texts with a coordinate that no dart has hit.
    Texts without elements have zeros.
    """
    n = np.diff(bounds)
    out = np.zeros((len(n), size), np.uint64)
    best = np.full(len(n) * size, np.inf)
    todo = np.flatnonzero(n > 0)
    limit = size * (np.log(size) + 2) / np.maximum(n, 1)
    while len(todo):
        text = np.repeat(todo, n[todo])
        first = np.repeat(bounds[todo] - np.r_[0, np.cumsum(n[todo])[:-1]], n[todo])
        state = elements[np.arange(len(text)) + first]
        rank = np.zeros(len(text))
        coordinate, ranks, darts = [], [], []
        while len(text):
            state = mixed(state, 1)
            rank = rank - np.log1p((state >> np.uint64(11)) * -(2.0**-53))
            near = rank <= limit[text]
            text, rank, state = text[near], rank[near], state[near]
            dart = mixed(state, 2)
            coordinate.append(text * size + (dart % np.uint64(size)).astype(np.int64))
            ranks.append(rank)
            darts.append(dart)
        coordinate, rank, dart = map(np.concatenate, (coordinate, ranks, darts))
        np.minimum.at(best, coordinate, rank)
        lowest = rank == best[coordinate]
        out.reshape(-1)[coordinate[lowest]] = dart[lowest]
        todo = todo[np.isinf(best.reshape(-1, size)[todo]).any(axis=1)]
        limit[todo] *= 2
    return out


def sketches(docs: DataFrame, id_col: str, text_col: str, bands: int, rows: int) -> DataFrame:
    """id; k1, k2: 128 bits that name the text's sequence of words; bands; elements (32 bits each)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            words = hashed_words(part.column("text"))
            elements = occurrences(*(found := runs(words, WORDS)))
            bounds = found[1]
            signature = signatures(elements, bounds, bands * rows).reshape(-1, bands, rows)
            band = np.zeros(signature.shape[:2], np.uint64) + np.arange(bands, dtype=np.uint64)
            for i in range(rows):
                band = mixed(band ^ signature[:, :, i], i)
            some = np.flatnonzero(np.diff(bounds) > 0)
            place = np.arange(len(words.words), dtype=np.uint64) - np.repeat(words.bounds[:-1], np.diff(words.bounds)).astype(np.uint64)
            keys = []
            for salt in (3, 4):
                key = np.zeros(part.num_rows, np.uint64)
                if len(some):
                    key[some] = np.add.reduceat(mixed(words.words + place * np.uint64(0xA0761D6478BD642F), salt), words.bounds[some])
                keys.append(key.view(np.int64))
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                elements[a:b].sort()
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *map(pa.array, keys), pa.array(np.diff(bounds) > 0),
                 pa.FixedSizeListArray.from_arrays(pa.array(band.view(np.int64).ravel()), bands).cast(pa.list_(pa.int64())),
                 binary_rows((elements >> np.uint64(32)).astype(np.uint32), bounds)],
                ["id", "k1", "k2", "has_words", "bands", "elements"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), word_bytes(F.col(text_col)).alias("text"))
    found = texts.mapInArrow(sketch, "id long, k1 long, k2 long, has_words boolean, bands array<long>, elements binary")
    return found


def compared(pairs: DataFrame, elements: DataFrame) -> DataFrame:
    """Each pair (a, b) with its weighted Jaccard ``similarity``, the sizes
    ``n_a`` and ``n_b``, how many elements are ``common``, and those of a
    ``beyond`` b."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            sizes, beyond = np.zeros((3, batch.num_rows), np.int32), []
            for i, (x, y) in enumerate(zip(batch.column("of_a"), batch.column("of_b"))):
                x, y = np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)
                only = x[y[np.minimum(np.searchsorted(y, x), len(y) - 1)] != x]
                sizes[:, i] = len(x), len(y), len(x) - len(only)
                beyond.append(only.view(np.int32))
            lists = pa.ListArray.from_arrays(offsets(np.array([len(x) for x in beyond])).astype(np.int32), np.concatenate(beyond))
            similarity = sizes[2] / (sizes[0] + sizes[1] - sizes[2])
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(similarity), *map(pa.array, sizes), lists],
                ["a", "b", "similarity", "n_a", "n_b", "common", "beyond"])

    return (pairs.join(elements.select(F.col("id").alias("a"), F.col("elements").alias("of_a")), "a")
            .join(elements.select(F.col("id").alias("b"), F.col("elements").alias("of_b")), "b")
            .select("a", "b", "of_a", "of_b").mapInArrow(
                compare, "a long, b long, similarity double, n_a int, n_b int, common int, beyond array<int>"))


def with_leaders(entries: DataFrame) -> DataFrame:
    """Pairs (a, b) of each text and the leaders of its buckets.  Of a bucket's
    texts the one that meets most others over all its buckets leads: among
    edited copies that is the text they were made from."""
    sizes = entries.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    texts = entries.join(sizes, "key").groupBy("id").agg(F.sum("n").alias("company"), F.collect_list("key").alias("keys"))
    shared = texts.select("id", "company", F.explode("keys").alias("key"))
    leaders = shared.groupBy("key").agg(F.max(F.struct("company", (-F.col("id")).alias("id"))).alias("leader"))
    return shared.join(leaders, "key").select(F.col("id").alias("a"), (-F.col("leader.id")).alias("b")).where("a != b").distinct()


def unsettled(led: DataFrame, classes: DataFrame, threshold: float, folder: str) -> DataFrame:
    """Pairs (a, b) with a common leader that may be similar although links
    don't connect them.

    One of the two, x, is then not similar to the leader.  Either they share an
    element that the leader lacks, or all they share is the leader's, too.  The
    second needs a y smaller than the leader, whose size is bounded by what x
    shares with the leader.  So pairs meet by such elements and such sizes.

    What a text shares with the leader also tells how many elements beyond it a
    similar text must have, too.  So texts meet by their rarest elements only:
    a passage that many of them hold doesn't bring all of them together.
    """
    members = led.join(classes, led["a"] == classes["node"], "left").select(
        F.col("a").alias("id"), F.col("b").alias("leader"), F.coalesce("component", "a").alias("class"), "similarity",
        (F.col("similarity") < threshold).alias("apart"), F.col("n_a").alias("n"), F.col("n_b").alias("of_leader"), "common", "beyond")
    texts = ["id", "class", "similarity", "apart", "n", "common"]
    members = members.join(members.where("apart").select("leader").distinct(), "leader", "left_semi")
    by_element = write_table(members.select("leader", F.explode("beyond").alias("at"), *texts),
                             f"{folder}/beyond-leaders")
    groups = (by_element.groupBy("leader", "at").agg(
        F.bit_xor(F.xxhash64("id")).alias("texts"), F.count(F.lit(1)).alias("size"),
        ((F.min("class") != F.max("class")) & F.max("apart")).alias("open")).where("open")
        .groupBy("leader", "texts", "size").agg(F.min("at").alias("at"), F.count(F.lit(1)).alias("elements")))  # the same texts meet once
    # "rest": a text's elements from this one on, the rarest first; a similar text shares enough of those after their first common one
    onwards = Window.partitionBy("leader", "id").orderBy(F.desc("size"), F.desc("at"))
    by_element = by_element.join(groups.select("leader", "at", "size", "elements"), ["leader", "at"]).withColumn(
        "rest", F.sum("elements").over(onwards)).where(f"rest >= n * {threshold} - common - 1e-6")
    enough = f"least(x.rest, y.rest) >= (x.n + y.n) * {threshold / (1 + threshold)} - least(x.common, y.common) - 1e-6"
    most = F.col("common") * ((1 + threshold) / threshold) - F.col("n") + 1e-6  # size of a text that can be similar within the leader
    by_size = members.where("apart").withColumn("least", F.ceil(F.col("n") * threshold - 1e-6)).withColumn(
        "most", F.least(F.col("of_leader") - 1, F.floor(most))).where("least <= most").select(
        "leader", F.explode(F.sequence(F.col("least").cast("int"), F.col("most").cast("int"))).alias("at"), *texts)
    smaller = members.where(f"n < of_leader AND common >= n * {threshold} - 1e-6").select(
        "leader", F.col("n").alias("at"), *texts)

    def meet(some: DataFrame, others: DataFrame, once: str) -> DataFrame:
        x, y = some.where("apart").alias("x"), others.alias("y")
        return x.join(y, ["leader", "at"]).where(
            f"x.class != y.class AND {once} AND abs(x.similarity - y.similarity) <= {1 - threshold + 1e-6}"  # distances obey the triangle inequality
            f" AND least(x.n, y.n) >= {threshold} * greatest(x.n, y.n) - 1e-6").select(
            F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))

    return meet(by_element, by_element, f"(x.id < y.id OR NOT y.apart) AND {enough}").unionByName(meet(by_size, smaller, "x.id != y.id")).distinct()


def linked(entries: DataFrame, elements: DataFrame, threshold: float, folder: str) -> DataFrame:
    """Components (node, component) of the similar texts that share buckets.

    ``entries``: (key, id).  The texts of a bucket are compared with its leader.
    That settles nearly all of them, as copies resemble their original.  The rest
    are compared with those texts that they can resemble by what they have beyond
    the leader.  The result is that of comparing all pairs of every bucket.
    """
    led = write_table(compared(with_leaders(entries), elements), f"{folder}/with-leaders")
    free_shuffle_files(led.sparkSession)  # all texts' elements moved for this; they move again below
    links = led.where(F.col("similarity") >= threshold).select("a", "b")
    classes = connected_components(links, f"{folder}/classes-of-leaders")
    rest = compared(unsettled(led, classes, threshold, folder), elements).select("a", "b", "similarity")
    rest = write_table(rest.where(F.col("similarity") >= threshold), f"{folder}/rest")
    return connected_components(classes.toDF("a", "b").unionByName(rest.select("a", "b")), f"{folder}/classes")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS,
                    id_col: str = "doc_id", text_col: str = "text", work_dir: str | None = None) -> DataFrame:
    """Class of near-duplicates of every document: ``id_col`` and ``class_id``,
    the smallest id of the class.

    Texts are linked if the weighted Jaccard similarity of their five-word
    shingles reaches ``similarity``; a class holds all texts that links
    connect.  Case and marks between words don't count.  Texts of fewer than
    five words are alike only if all their words are.  Texts without a word
    form one class if equal; a null text counts as empty.  A row without an id
    joins its copies' class, which is null if none of them has an id.  Other
    columns are not read.
    """
    base = job_dir(docs.sparkSession, "near_dedup", work_dir)
    plain = F.coalesce(F.col(text_col), F.lit(""))
    made = write_table(sketches(docs, id_col, text_col, bands, rows), f"{base}/sketches")
    wordless = docs.select(F.col(id_col).cast("long").alias("id"), plain.alias("t")).where(~F.lower("t").rlike(r"[^\x00-/:-`{-\x7f]"))
    made_keys = made.where("has_words").select("id", "k1", "k2").unionByName(
        wordless.select("id", F.xxhash64(F.lit(1), "t").alias("k1"), F.xxhash64(F.lit(2), "t").alias("k2")))
    texts = made.where("has_words").groupBy("k1", "k2").agg(
        F.min_by("bands", "id").alias("bands"), F.min("id").alias("id"))
    entries = write_table(texts.where("id IS NOT NULL").select("id", F.explode("bands").alias("key")), f"{base}/entries")
    classes = linked(entries, made.select("id", "elements"), similarity, base)
    copies = made_keys.groupBy("k1", "k2").agg(F.min("id").alias("first"))
    named = copies.join(classes, copies["first"] == classes["node"], "left").select(
        "k1", "k2", F.coalesce("component", "first").alias("class_id"))
    return made_keys.join(named, ["k1", "k2"]).select(F.col("id").alias(id_col), "class_id")

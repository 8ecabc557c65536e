"""Tries of conversations that may start with turns of other conversations.

A conversation can be rebuilt: some first turns of a base conversation, then
its own later turns.  Every run of turns has a fingerprint, the pair (length,
product), and two runs combine into that of their concatenation without their
texts.  So the fingerprints of all prefixes of a rebuilt conversation follow
from those of the two originals, and rebuilt texts are never made.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.storage import job_dir, write_table

#: Products are taken modulo this prime, once for each of LANES multipliers.
MODULUS = 2**31 - 1
LANES = 3
#: Ids of conversations that end at one node are joined in blocks of this many neighbouring ids.
ID_BLOCK = 4096

TURNS = "part int, conv_id long, pos long, product array<long>, step array<long>, bytes long, n_bytes long, ref binary"


def multipliers(attempt: int, modulus: int) -> list[int]:
    return [int(x) for x in np.random.default_rng(attempt).integers(2, modulus - 1, LANES)]


def powers(base: int, exponents: np.ndarray, modulus: int) -> np.ndarray:
    """base ** exponents for whole arrays, by repeated squaring."""
    out, exponents = np.ones(len(exponents), np.int64), exponents.copy()
    while exponents.any():
        out = np.where(exponents & 1, out * base % modulus, out)
        base, exponents = base * base % modulus, exponents >> 1
    return out


def power(base: int, exponent: Column, modulus: int) -> Column:
    """base ** exponent for exponents below 2 ** 31."""
    squares = F.array(*[F.lit(pow(base, 1 << i, modulus)).cast("long") for i in range(31)])
    factors = F.transform(squares, lambda s, i: F.when(F.getbit(exponent, i) == 1, s).otherwise(F.lit(1)))
    return F.aggregate(factors, F.lit(1).cast("long"), lambda a, s: a * s % modulus)


def lanes(make) -> Column:
    return F.array(*[make(i) for i in range(LANES)])


def fingerprinted_turns(conversations: DataFrame, bases: list[int], modulus: int, path: str) -> DataFrame:
    """One row per turn: its place in the conversation, the product and the
    text bytes of all turns up to it, and the digest that stands for it.

    Turns are sorted over all tasks, so a conversation of any length is spread
    over them.  Each task multiplies its own stretch; what a conversation
    brings along from earlier tasks is combined with it afterwards.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, n, product, size = TaskContext.get().partitionId(), None, 0, [0] * LANES, 0
        for b in (b for b in batches if b.num_rows):
            conv, own = b.column("conv_id").to_numpy(), b.column("n_bytes").to_numpy()
            marks = np.frombuffer(b"".join(b.column("ref").to_pylist()), "<u8").reshape(-1, 4)
            start = np.flatnonzero(np.r_[True, conv[1:] != conv[:-1]])
            of = np.repeat(np.arange(len(start)), np.diff(np.r_[start, len(conv)]))
            first = (of == 0) & (conv[0] == last)  # goes on from the batch before
            pos = np.arange(len(conv)) - start[of] + 1 + n * first
            steps = [(marks[:, i] % np.uint64(modulus)).astype(np.int64) * powers(base, pos, modulus) % modulus
                     for i, base in enumerate(bases)]

            def running(values: np.ndarray, before: int) -> np.ndarray:
                total = np.cumsum(values)
                return total - (total[start] - values[start])[of] + before * first

            products = [running(s, p) % modulus for s, p in zip(steps, product)]
            sizes = running(own, size)
            last, n, product, size = conv[-1], int(pos[-1]), [int(p[-1]) for p in products], int(sizes[-1])
            cells = [pa.FixedSizeListArray.from_arrays(pa.array(np.stack(x, 1).ravel()), LANES).cast(pa.list_(pa.int64()))
                     for x in (products, steps)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(conv), part, np.int32)), b.column("conv_id"), pa.array(pos), *cells, pa.array(sizes),
                 b.column("n_bytes"), b.column("ref")],
                ["part", "conv_id", "pos", "product", "step", "bytes", "n_bytes", "ref"])

    spark = conversations.sparkSession
    turns = conversations.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text").select(
        "conv_id", F.octet_length("text").cast("long").alias("n_bytes"),
        F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)).alias("ref"))
    turns = write_table(turns.mapInArrow(walk, TURNS), path)
    carried, held = [], None
    for r in turns.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "pos", "product", "bytes")).alias(
            "last")).orderBy("part").collect():  # one row for each task that sorted turns
        end = r["last"]
        if held and held[0] == r["first"]:
            factor = [pow(b, held[1], modulus) for b in bases]
            carried.append((r["part"], *held, factor))
            if end["conv_id"] == held[0]:
                held = (held[0], held[1] + end["pos"], [(p + f * q) % modulus for p, f, q in zip(held[2], factor, end["product"])],
                        held[3] + end["bytes"])
                continue
        held = tuple(end)
    if not carried:
        return turns.drop("part")
    before = spark.createDataFrame(carried, "part int, conv_id long, n long, brought array<long>, size long, factor array<long>")
    joined = turns.join(F.broadcast(before), ["part", "conv_id"], "left")
    goes_on = F.col("n").isNotNull()
    return joined.select(
        "conv_id", (F.col("pos") + F.coalesce("n", F.lit(0))).alias("pos"),
        F.when(goes_on, lanes(lambda i: (F.col("brought")[i] + F.col("factor")[i] * F.col("product")[i]) % modulus)).otherwise(
            F.col("product")).alias("product"),
        F.when(goes_on, lanes(lambda i: F.col("factor")[i] * F.col("step")[i] % modulus)).otherwise(F.col("step")).alias("step"),
        (F.col("bytes") + F.coalesce("size", F.lit(0))).alias("bytes"), "n_bytes", "ref")


def rebuilt_prefixes(turns: DataFrame, base_id: Column, head_turns: Column, bases: list[int], modulus: int) -> DataFrame:
    """One row per rebuilt conversation and depth, the textless root included."""
    head = head_turns.cast("long")
    convs = turns.groupBy("conv_id").agg(
        F.max("pos").alias("n_own"), F.max(F.when(F.col("pos") == head, F.struct("product", "bytes"))).alias("cut"))
    of_base = turns.withColumnRenamed("conv_id", "base")
    heads = convs.select("conv_id", base_id.alias("base"), head.alias("head")).join(of_base, "base").where("pos <= head").select(
        "conv_id", F.lit(False).alias("own"), *turns.columns[1:])
    joint = heads.groupBy("conv_id").agg(F.max(F.struct("pos", "product", "bytes")).alias("joint"))
    none = F.array(*[F.lit(0).cast("long")] * LANES)
    spine = convs.join(joint, "conv_id", "left").select(
        "conv_id", head.alias("head"), F.coalesce("joint.pos", F.lit(0)).alias("n_head"), F.coalesce("joint.product", none).alias("joint"),
        F.coalesce("joint.bytes", F.lit(0)).alias("joint_bytes"), F.coalesce("cut.product", none).alias("cut"),
        F.coalesce("cut.bytes", F.lit(0)).alias("cut_bytes"), F.greatest(F.col("n_own") - head, F.lit(0)).alias("n_tail"))
    # own turns move up where the base has fewer turns than asked for
    spine = spine.select("*", lanes(lambda i: power(pow(bases[i], -1, modulus), F.col("head") - F.col("n_head"), modulus)).alias("shift"))
    own = turns.where(F.col("pos") > head).select("conv_id", F.lit(True).alias("own"), *turns.columns[1:])
    root = convs.select("conv_id", F.lit(False).alias("own"), F.lit(0).cast("long").alias("pos"), none.alias("product"), none.alias("step"),
                        F.lit(0).cast("long").alias("bytes"), F.lit(0).cast("long").alias("n_bytes"), F.lit(b"").alias("ref"))
    rows = own.union(heads).union(root).join(spine, "conv_id")
    product = F.when(F.col("own"), lanes(lambda i: (F.col("joint")[i] + F.col("shift")[i] * F.pmod(
        F.col("product")[i] - F.col("cut")[i], F.lit(modulus))) % modulus)).otherwise(F.col("product"))
    step = F.when(F.col("own"), lanes(lambda i: F.col("shift")[i] * F.col("step")[i] % modulus)).otherwise(F.col("step"))
    return rows.select(
        "conv_id", F.when(F.col("own"), F.col("pos") - F.col("head") + F.col("n_head")).otherwise(F.col("pos")).alias("depth"),
        product.alias("product"), step.alias("step"), (F.col("n_head") + F.col("n_tail")).alias("n_turns"), "ref",
        (F.when(F.col("own"), F.col("bytes") - F.col("cut_bytes") + F.col("joint_bytes")).otherwise(F.col("bytes"))
         - F.col("n_bytes")).alias("before"), "n_bytes").select(
        "conv_id", "depth", "product", "n_turns", "ref", "before", "n_bytes",
        lanes(lambda i: F.pmod(F.col("product")[i] - F.col("step")[i], F.lit(modulus))).alias("above"))


def end_digests(prefixes: DataFrame) -> DataFrame:
    """For every node at which conversations end, the SHA-256 of their ids in
    ascending order.  Ids are joined in blocks, and one task hashes a node's
    blocks one after the other."""
    blocks = prefixes.where("depth = n_turns").groupBy("depth", "product", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"depth": [node[0]], "product": [node[1]], "ends_sha256": [state.hexdigest()]})

        for row in (r for b in batches for r in b.to_pylist()):
            if node != (row["depth"], row["product"]):
                if node:
                    yield done()
                node, state = (row["depth"], row["product"]), hashlib.sha256(row["ids"].encode())
            else:
                state.update(b"," + row["ids"].encode())
        if node:
            yield done()

    return blocks.repartition("depth", "product").sortWithinPartitions("depth", "product", "block").mapInArrow(
        digest, "depth long, product array<long>, ends_sha256 string")


def prefix_trie(conversations: DataFrame, base_id: Column | None = None, head_turns: Column | None = None, modulus: int = MODULUS,
                work_dir: str | None = None) -> DataFrame:
    """The trie of all rebuilt conversations, one row per node.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.
    ``base_id`` and ``head_turns`` are expressions over ``conv_id``: a
    conversation becomes the first ``head_turns`` turns of conversation
    ``base_id`` (all if it has fewer, none if there is no such conversation)
    and its own turns after the first ``head_turns``.  By default each stays as
    it is.

    A node is a distinct run of first turns (role and text).  Returns
    ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``;
    ``n_convs``, the conversations that start with the run; ``n_children``;
    ``n_leaves``, childless nodes in its subtree; ``saved_tokens``, the text
    bytes that its subtree stores once instead of for every member; and
    ``ends_sha256``, a digest of the ids of members that end there.

    Turns with equal or missing numbers follow role and text, missing numbers
    first; repeated rows are repeated turns.  A null role or text is empty.  Rows
    without a conversation id belong to no conversation and are left out.  An
    empty table has no nodes.  Other columns are not read.

    Nodes are found by fingerprint.  Then each node's members must all refer to
    the same last turn by SHA-256.  With that true of every node, no two runs
    share a fingerprint.  If it fails anywhere, other multipliers are tried.
    """
    spark, base = conversations.sparkSession, job_dir(conversations.sparkSession, "prefix_trie", work_dir)
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    base_id = F.col("conv_id") if base_id is None else base_id
    head_turns = F.lit(0) if head_turns is None else head_turns
    attempt = 0
    while True:
        bases = multipliers(attempt, modulus)
        marked = fingerprinted_turns(turns, bases, modulus, f"{base}/turns-{attempt}")
        prefixes = write_table(rebuilt_prefixes(marked, base_id, head_turns, bases, modulus), f"{base}/prefixes-{attempt}")
        nodes = write_table(prefixes.groupBy("depth", "product").agg(
            F.min("conv_id").alias("conv_id"), F.min("ref").alias("ref"), F.max("ref").alias("other_ref"), F.min("before").alias("before"),
            F.min("above").alias("above"), F.max("n_turns").alias("longest")), f"{base}/nodes-{attempt}")
        if nodes.where("ref != other_ref").isEmpty():
            break
        attempt += 1
    root = nodes.where("depth = 0").first()
    # a conversation is the smallest member from some depth on: its chain of nodes
    chains = nodes.groupBy("conv_id").agg(F.min(F.struct("depth", "before", "above")).alias("top"),
                                          F.max((F.col("longest") == F.col("depth")).cast("int")).alias("leaf"))
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("product").alias("above"), F.col("conv_id").alias("parent"))
    deep = chains.where("top.depth > 1").select("conv_id", "top.depth", "top.before", "top.above", "leaf").join(
        above, ["depth", "above"]).select("conv_id", F.col("depth").alias("top"), F.col("before").alias("shared"), "leaf", "parent")
    flat = chains.where("top.depth <= 1").select(
        "conv_id", "top.depth", "top.before", "leaf", F.when(F.col("top.depth") == 1, F.lit(root and root["conv_id"])).cast("long"))
    ends = prefixes.where("depth = n_turns").select("conv_id", (F.col("before") + F.col("n_bytes")).alias("whole"))
    rows = prefixes.join(ends.join(deep.union(flat), "conv_id", "left"), "conv_id")
    found = rows.groupBy("depth", "product").agg(
        F.min(F.struct("conv_id", F.when(F.col("top") < F.col("depth"), F.col("conv_id")).otherwise(F.col("parent")).alias("parent"))).alias("own"),
        F.count("*").alias("n_convs"), F.count_if((F.col("n_turns") > F.col("depth")) & (F.col("top") <= F.col("depth") + 1)).alias("n_children"),
        F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"),
        F.sum(F.greatest(F.coalesce("shared", "whole") - F.col("before"), F.lit(0))).alias("saved_tokens"))
    return found.join(end_digests(prefixes), ["depth", "product"], "left").select(
        F.col("own.conv_id").alias("conv_id"), "depth", F.col("own.parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))

"""The operators applied to a corpus folder, with production parameters.

Each function takes ``(spark, data_dir)`` and reads ``documents`` whole.
Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm import backoff, byte_bpe, exact_dedup, language_id, line_dedup, mixing, near_dedup, prefix_trie, quality, token_files, whitening
from cohortspark.sources.tables import read_table
from cohortspark.storage import job_dir


#: Split pattern of the byte-level rank files.
BYTE_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_ranks() -> bytes:
    """Content of the rank file of the multilingual byte-level vocabulary."""
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


def corpus_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and list each document as read back:
    its place among all ids, number of ids and their checksum."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    out = job_dir(spark, "token_files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), tokenizer, out, end_id=2)
    return token_files.read_token_files(spark, out).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document by the multilingual byte-level vocabulary, decode
    the ids, and list the number of ids with digests of ids and decoded bytes."""
    ranks = byte_bpe_ranks()
    coded = byte_bpe.encode_texts(read_table(spark, data_dir, "documents"), ranks, BYTE_BPE_PATTERN)
    return byte_bpe.decode_tokens(coded, ranks, BYTE_BPE_PATTERN).select(
        "doc_id", F.floor(F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all with an equal text."""
    return exact_dedup.exact_groups(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen a quarter of them."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.fit(docs.where(~language_id.held_out("doc_id")))
    return language_id.identify(docs, model).select(
        "doc_id", language_id.held_out("doc_id").alias("held_out"), "lang_pred", "score", "spans")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near-duplicates."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus mixed anew: sources weigh as the root of their size."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"), power=0.5)


def common_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share, as a digest."""
    kept = line_dedup.drop_common_lines(read_table(spark, data_dir, "documents"), min_docs=10, min_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language-model score by the rest of the corpus."""
    return backoff.score_documents(read_table(spark, data_dir, "documents"))


def rebuilt_conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trie of conversations that branch off the first of their five after up
    to eight turns, as when an agent resumes a saved conversation."""
    conv = F.col("conv_id")
    return prefix_trie.prefix_trie(read_table(spark, data_dir, "conversations"), base_id=conv - conv % 5,
                                   head_turns=F.crc32(conv.cast("string")) % 9)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, from values in
    steps of 1/1024.  Embeddings that are null or hold a null or non-finite
    entry are left out, as are those of another length than most."""
    finite = F.transform("embedding", lambda c: F.when(F.abs(c) < float("inf"), c.cast("double")))
    whole = read_table(spark, data_dir, "embeddings").withColumn("embedding", finite).where("forall(embedding, c -> c IS NOT NULL)")
    usual = whole.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    x = F.transform("embedding", lambda c: F.floor(c * 1024) + 100000)
    rows = whole.where(F.size("embedding") == (usual["width"] if usual else 0)).select("vec_id", x.alias("x"))
    model = whitening.fit(rows.select("x"))
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    shares = F.array(*[F.lit(float(s)) for s in model.explained])
    return whitening.whiten(rows, model, "x").select(
        "vec_id", whitening.squared_deviation(F.col("x"), model).alias("deviation"), F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.nanvl(shares[F.col("i")], F.lit(None).cast("double")).alias("explained"),
        F.lit(whitening.identity_error(rows.select("x"), model)).cast("double").alias("identity_error"))


#: Documents that score at least this much count as good.  Most labelled ones are, so doubtful ones stay.
GOOD = 0.3


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document.  A fifth of the documents is held out:
    their labels aren't learned from, so that the scores can be tested on them."""
    docs, held_out = read_table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return quality.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))

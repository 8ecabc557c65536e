"""From raw documents to token ids: the stages of the corpus pipeline.

Each stage takes the documents that the one before it kept.  ``run`` applies
them in order and writes every stage's result to the shared folder, so a run
that is cut off can go on from the last complete stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm import byte_bpe, language_id, line_dedup, mixing, near_dedup
from cohortspark.llm.queries import BYTE_BPE_PATTERN, byte_bpe_ranks
from cohortspark.sources.tables import read_table
from cohortspark.storage import free_shuffle_files, job_dir, write_table

#: Share of a text's letters that its main language must hold.
MAIN_LANGUAGE = 0.5


def plain(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The same rows with columns named by their place, and those names, so
    that no column of the documents can clash with a stage's own."""
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or without a main language; name the
    language of those without a label."""
    model = language_id.fit(docs.where(~language_id.held_out("doc_id")))
    own, c = plain(docs)
    keyed = own.withColumn("key", F.struct(*line_dedup.document_key(c["doc_id"], c["text"])))
    found = language_id.identify(keyed, model, id_col="key", text_col=c["text"]).where(
        (F.col("lang_pred") != "und") & (F.col("score") >= MAIN_LANGUAGE)).select("key", "lang_pred").distinct()
    return keyed.join(found, "key").withColumn(c["lang"], F.coalesce(c["lang"], "lang_pred")).select(*c.values()).toDF(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each line that many documents share in one of them; documents
    that held nothing else go."""
    kept = line_dedup.drop_common_lines(docs, min_docs=10, min_chars=1, keep_first=True)
    return (kept.where("n_dropped = 0 OR trim(text) != ''").withColumn("n_chars", F.length("text").cast("long"))
            .select(*docs.columns))


def firsts_of_classes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Keys of the rows that stay, one for each class of near-duplicates, as a written table."""
    keyed = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *line_dedup.document_key(id_col, text_col))
    classes = near_dedup.near_duplicates(keyed, id_col="d1").distinct()
    first = keyed.select("doc_id", "d1", "d2").join(classes, "d1").groupBy("class_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "d1", "d2")).alias("first"))
    return write_table(first.select("first.d1", "first.d2"), job_dir(docs.sparkSession, "first_documents"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group; one without an id
    only where none has one.  Ids may be missing or repeated, so rows are told
    apart by id and text."""
    own, c = plain(docs)
    first = firsts_of_classes(own, c["doc_id"], c["text"])
    free_shuffle_files(spark)  # the texts, which move next, take as much disk again
    keyed = own.select("*", *line_dedup.document_key(c["doc_id"], c["text"]))
    return keyed.join(first, ["d1", "d2"], "left_semi").dropDuplicates(["d1", "d2"]).select(*c.values()).toDF(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that large sources weigh as the root of their size.
    Null and empty texts have no size; rows with equal ids and texts are
    repeated equally often."""
    own, c = plain(docs)
    mixed = mixing.mix_sources(own, power=0.5, id_col=c["doc_id"], source_col=c["source"], text_col=c["text"])
    return mixed.select(*c.values()).toDF(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every row: doc_id, n_tokens, token_ids.  A null or empty text has none."""
    return byte_bpe.encode_texts(docs, byte_bpe_ranks(), BYTE_BPE_PATTERN).select(
        "doc_id", F.floor(F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_shared_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("mixing sources", mix_to_weights),
    ("byte-pair encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs, base = read_table(spark, sf_dir, "documents"), job_dir(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{base}/stage-{i + 1}")
    return docs

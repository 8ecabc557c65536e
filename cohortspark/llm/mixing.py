"""Mixing sources to target weights by repeating documents.

Each source gets a mean repetition rate that brings it to its share of the
mix.  A document's own count comes from a Poisson distribution with that mean,
inverted at a number hashed from the document, so reruns give the same mix.
The copies are then shuffled over all partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.storage import job_dir, write_table

#: Rows of the table of rates up to which it is broadcast; larger tables are shuffled.
BROADCAST_SOURCES = 50_000

#: Largest mean that is inverted at once; a larger one is a sum of equal parts.
PART_MEAN = 32.0


def uniform(*columns: Column) -> Column:
    """A number in [0, 1) hashed from the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) * F.lit(2.0**-53)


def inverse_poisson(u: Column, mean: Column) -> Column:
    """The smallest k with P(X <= k) > u, for X Poisson with the mean (at most
    ``PART_MEAN``).  The steps reach past the last k that a double can tell."""
    first = F.exp(-mean)
    start = F.struct(F.lit(0).alias("k"), first.alias("p"), first.alias("below"))

    def step(s: Column, k: Column) -> Column:
        p = s["p"] * mean / k
        return F.when(u >= s["below"], F.struct(k.alias("k"), p.alias("p"), (s["below"] + p).alias("below"))).otherwise(s)

    most = F.ceil(mean + 9 * F.sqrt(mean) + 12).cast("int")
    return F.aggregate(F.sequence(F.lit(1), most), start, step, lambda s: s["k"])


def poisson_count(mean: Column, seed: int, *key: Column) -> Column:
    """A Poisson count with any mean, seeded by the key."""
    parts = F.greatest(F.lit(1), F.ceil(mean / PART_MEAN).cast("int"))
    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0),
                       lambda n, i: n + inverse_poisson(uniform(F.lit(seed), i, *key), mean / parts))


def source_rates(docs: DataFrame, weights: dict[str, float] | None, power: float, epochs: float,
                 source_col: str, text_col: str) -> DataFrame:
    """Mean repetitions of each source's documents: source, bytes, rate."""
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.coalesce(F.octet_length(text_col), F.lit(0))).cast("double").alias("bytes"))
    if weights is None:
        weight = F.pow("bytes", F.lit(power))
    else:
        weight = F.lit(0.0)
        for source, w in weights.items():
            weight = F.when(F.col("source") == source, F.lit(float(w))).otherwise(weight)
    sizes = sizes.withColumn("weight", F.when(F.col("bytes") > 0, weight).otherwise(0.0))
    total = sizes.agg(F.sum("bytes").alias("bytes"), F.sum("weight").alias("weight")).first()
    rate = F.lit(epochs) * F.lit(total.bytes or 0.0) * F.col("weight") / F.lit(total.weight or 1.0)
    return sizes.select("source", "bytes", F.coalesce(F.try_divide(rate, F.col("bytes")), F.lit(0.0)).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, power: float = 0.5, epochs: float = 1.0,
                seed: int = 17, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                work_dir: str | None = None) -> DataFrame:
    """Repeat documents so that each source has its share of the text.

    ``weights``: share of each source; sources without one leave the mix.
    Without ``weights`` a source's share is its size to the ``power``: 1 keeps
    the shares, 0 makes them equal.  ``epochs``: expected size of the mix, in
    sizes of the input.  Sizes are bytes of text, so a source that has only
    null or empty texts has no share.  A null source is a source of its own.

    Returns the columns of ``docs``, with ``copy`` (from 1) and ``mix_key``,
    the place in the shuffled order.  Rows with equal ids and texts get equal
    counts.  Columns of ``docs`` with these two names are replaced.
    """
    spark = docs.sparkSession
    rates = write_table(source_rates(docs, weights, power, epochs, source_col, text_col),
                        job_dir(spark, "source_rates", work_dir))
    rates = rates.select(F.col("source").alias("_mix_source"), F.col("rate").alias("_mix_rate"))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    own = [c for c in docs.columns if c not in ("copy", "mix_key")]
    counted = docs.select(*own).join(rates, F.col(source_col).eqNullSafe(F.col("_mix_source"))).withColumn(
        "_mix_count", poisson_count(F.col("_mix_rate"), seed, F.col(id_col), F.col(text_col)))
    copies = counted.where("_mix_count > 0").select(*own, F.explode(F.sequence(F.lit(1), "_mix_count")).alias("copy"))
    keyed = copies.withColumn("mix_key", F.xxhash64(F.lit(seed + 1), id_col, "copy", text_col))
    return keyed.repartition("mix_key").sortWithinPartitions("mix_key")

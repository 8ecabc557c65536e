"""Repetition counts against the Poisson distribution, and shares of the mix."""

import math

from cohortspark.llm import mixing as M
from pyspark.sql import functions as F


def poisson_inverse(u, mean):
    k, p = 0, math.exp(-mean)
    below = p
    while u >= below:
        k += 1
        p *= mean / k
        below += p
    return k


def test_inversion_matches_plain_loop(spark):
    rows = [(u / 97, m) for u in range(97) for m in (0.01, 0.4, 1.0, 3.7, 31.0)]
    df = spark.createDataFrame(rows, "u double, mean double")
    got = df.withColumn("k", M.inverse_poisson(F.col("u"), F.col("mean"))).collect()
    assert all(r.k == poisson_inverse(r.u, r.mean) for r in got)


def test_large_means_keep_mean_and_variance(spark):
    k = spark.range(4000).select(M.poisson_count(F.lit(100.0), 1, F.col("id")).alias("k"))
    mean, variance = k.agg(F.avg("k"), F.variance("k")).first()
    assert abs(mean - 100) < 1 and abs(variance - 100) < 12


def test_shares_and_repeatability(spark):
    # one source holds a third of the rows
    docs = spark.range(9000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'big', concat('s', id % 5)) AS source",
                                        "repeat('x', 10) AS text", "'clash' AS rate", "id AS bytes")
    mix = M.mix_sources(docs, power=0.0)
    n = {r[0]: r[1] for r in mix.groupBy("source").count().collect()}
    assert all(abs(v - 1500) < 200 for v in n.values()) and len(n) == 6
    assert mix.columns == [*docs.columns, "copy", "mix_key"]
    again = M.mix_sources(docs.repartition(5), power=0.0)
    assert again.exceptAll(mix).isEmpty() and mix.exceptAll(again).isEmpty()
    some = M.mix_sources(docs, weights={"big": 3, "s1": 1})
    assert {r[0] for r in some.select("source").distinct().collect()} == {"big", "s1"}


def test_odd_rows(spark, odd_docs):
    docs = odd_docs.withColumn("source", F.when(F.col("doc_id") % 2 == 0, "a"))
    assert M.mix_sources(docs, epochs=5.0).select("source").distinct().count() == 2
    assert M.mix_sources(docs.limit(0)).count() == 0
    assert M.mix_sources(docs.withColumn("text", F.lit(None).cast("string"))).count() == 0

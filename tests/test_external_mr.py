"""Mendelian randomisation against other studies' files.  All rows are made up for the test."""

import pytest

from cohortspark.plans.external import external_mr

HEADER = "rsid\tEA\tNEA\tEAF\tbeta\tse\tpval\tsamplesize"


def tables(spark, folder, lines):
    stats = [("t1", 1, 100 * i, f"1:{100 * i}_A_G", "A", "G", 0.3, 1.0, 1000, 0.5 + i / 10, 0.1, 25.0, 9.0 - i) for i in range(1, 6)]
    spark.createDataFrame(stats, "trait string, chrom int, genpos long, variant_id string, allele0 string, allele1 string, a1freq double, "
                          "info double, n long, beta double, se double, chisq double, log10p double").write.parquet(f"{folder}/variant_stats.parquet")
    # the fifth variant is linked to the first, so it isn't independent
    spark.createDataFrame([("1:100_A_G", 1, 100, "1:500_A_G", 500, 0.9, 0.81)], "snp1 string, chrom int, pos1 long, snp2 string, pos2 long, r double, "
                          "r2 double").write.parquet(f"{folder}/ld_pairs.parquet")
    names = [(1, 1, 100, "G", "A", "rs1"), (2, 1, 200, "A", "G", "rs2,rs22"), (3, 1, 300, "A", "G", "rs3")]
    spark.createDataFrame(names, "row_no long, chrom int, pos long, allele1 string, allele2 string, rsids string").write.parquet(
        f"{folder}/variant_names.parquet")
    rows = [(f, i + 1, x) for f, own in lines.items() for i, x in enumerate([HEADER, *own])]
    spark.createDataFrame(rows, "file string, line_no long, line string").write.parquet(f"{folder}/stats_files.parquet")
    return str(folder)


def test_lookup_alignment_and_missing_instruments(spark, tmp_path):
    lines = {
        "a.tsv": ["rs1\tG\tA\t.3\t0.30\t0.1\t1\t9", "rs1\tG\tA\t.3\t9\t0.1\t1\t9", "rs2\ta\tg\t.3\t-0.35\t0.2\t1\t9", "rs3\tC\tG\t.3\t1\t0.1\t1\t9"],
        "b.tsv": ["rs2\tG\tA\t.3\t\t0.1\t1\t9", "rs2\tG\tA\t.3\t0.7\t0.1\t1\t9", "1:400_A_G\tT\tA\t.3\t0.7\t0.1\t1\t9"],
        "c.tsv": ["rs9\tG\tA\t.3\t0.7\t0.1\t1\t9"],
    }
    got = {r["outcome"]: r for r in external_mr(spark, tables(spark, tmp_path, lines), str(tmp_path / "out")).collect()}
    assert set(got) == {"a.tsv", "b.tsv"}
    bx, by, w = (0.6, 0.7), (0.30, 0.35), (100, 25)
    a = got["a.tsv"]
    assert (a["method"], a["n_snp"], a["n_missing"]) == ("ivw", 2, 1)
    assert a["b"] == pytest.approx(sum(x * y * v for x, y, v in zip(bx, by, w)) / sum(x * x * v for x, v in zip(bx, w)))
    b = got["b.tsv"]
    assert (b["method"], b["n_snp"], b["n_missing"]) == ("wald", 1, 2)
    assert (b["b"], b["se"]) == (pytest.approx(1.0), pytest.approx(0.1 / 0.7))
    missing = spark.read.parquet(f"{tmp_path}/out/external_mr/missing").collect()
    assert {(r["outcome"], r["variant_id"]) for r in missing} == {
        ("a.tsv", "1:400_A_G"), ("b.tsv", "1:100_A_G"), ("b.tsv", "1:300_A_G"), *[("c.tsv", f"1:{p}_A_G") for p in (100, 200, 300, 400)]}

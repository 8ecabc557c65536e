"""Intake of summary-statistics files.  The lines are made up for the test."""

from cohortspark.plans.external import sumstats_intake
from cohortspark.sources import sumstats


def table(header, *lines):
    return ["\t".join(header.split()), *["\t".join(x.split(" ")) for x in lines]]


FILES = {
    "scan.tsv": table("pval rsid allele_A allele_B eaf beta beta_se all_total", "0.01 rs1 a g 0.2 -0.5 0.1 100", "0 rs2 A G NA 1e-2 0.1 NA",
                      "0.01 rs3 A G 0.2 0.5 0 100", "0.01 rs4 A G 0.2 x 0.1 100", "0.01 NA A G 0.2 0.5 0.1 100", "0.01 rs5 A  0.2 0.5 0.1 100",
                      "0.01 rs6 A G 0.2", "1 rs7 A G 0.2 0.5 .1 100 ", "0.01 rs1 a g 0.2 -0.5 0.1 100"),
    "x_logpval_1.tsv": table("EA rsid NEA EAF beta se pval samplesize", "T rs1 C nan 2. 1 12.5 7", "T rs1 C 0.5 2 1 -0 7.5"),
    "gwama.tsv": table("n_samples rsid reference_allele other_allele eaf beta se p-value", "5 rs1 T C 0.5 2 1 0.1"),
    "metal.tsv": table("MarkerName Allele1 Allele2 Freq1 Effect StdErr P-value", "1:5_A_T t a 0.5 2 1 0.001"),
    "unknown.tsv": table("MarkerName Allele1 allele2 Freq1 Effect StdErr P-value", "1:5_A_T t a 0.5 2 1 0.1"),
}
ACCEPTED = {
    ("scan.tsv", 2): ("rs1", "G", "A", 0.2, -0.5, 0.1, 2.0, 100), ("scan.tsv", 3): ("rs2", "G", "A", None, 0.01, 0.1, None, None),
    ("scan.tsv", 10): ("rs1", "G", "A", 0.2, -0.5, 0.1, 2.0, 100), ("x_logpval_1.tsv", 2): ("rs1", "T", "C", None, 2.0, 1.0, 12.5, 7),
    ("x_logpval_1.tsv", 3): ("rs1", "T", "C", 0.5, 2.0, 1.0, 0.0, 7), ("gwama.tsv", 2): ("rs1", "T", "C", 0.5, 2.0, 1.0, 1.0, 5),
    ("metal.tsv", 2): ("1:5_A_T", "A", "T", 0.5, 2.0, 1.0, 3.0, None),
}
REJECTED = {
    ("scan.tsv", 4): "no standard error above 0", ("scan.tsv", 5): "no effect", ("scan.tsv", 6): "no id", ("scan.tsv", 7): "allele missing",
    ("scan.tsv", 8): "other number of cells than the header", ("scan.tsv", 9): "other number of cells than the header",
    ("unknown.tsv", 1): "file of no known layout", ("unknown.tsv", 2): "file of no known layout", ("headless.tsv", 2): "file without header",
}


def test_every_layout_and_reason(spark, tmp_path):
    rows = [(f, i + 1, x) for f, lines in FILES.items() for i, x in enumerate(lines)] + [("headless.tsv", 2, "rs1\tA")]
    spark.createDataFrame(rows, "file string, line_no long, line string").write.parquet(f"{tmp_path}/stats_files.parquet")
    got = {(r[0], r[1]): tuple(r)[2:] for r in sumstats_intake(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert got == ACCEPTED
    rejected = spark.read.parquet(f"{tmp_path}/out/sumstats_rejected")
    assert {(r["file"], r["line_no"]): r["reason"] for r in rejected.collect()} == REJECTED
    assert sorted(p.name for p in (tmp_path / "out" / "sumstats").glob("file=*")) == sorted(f"file={f}" for f in {k[0] for k in ACCEPTED})


def test_lines_of_split_files_keep_their_numbers(spark, tmp_path):
    for name, n in (("a.tsv", 3000), ("b.tsv", 1), ("c.tsv", 700)):
        (tmp_path / name).write_text("".join(f"{name} {i + 1}\n" for i in range(n)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5k")
    try:
        lines = sumstats.read_lines(spark, f"{tmp_path}/*.tsv").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(lines) == 3701 and all(r["line"] == f"{r['file']} {r['line_no']}" for r in lines)

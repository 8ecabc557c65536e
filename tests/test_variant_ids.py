"""Reference-id mapping and build moves against plain-Python versions on
small tables made up for the test."""

from cohortspark.operators import variant_ids as V


def test_map_rsid_both_orders_first_id_and_misses(spark):
    rows = spark.createDataFrame(
        [("1:100_A_G", 1), ("1:100_G_A", 2), ("1:200_C_T", 3), ("2:5_AT_A", 4),
         ("3:7_G_C", 5), ("3:7_G_C", 6), (None, 7)], "variant_id string, k int")
    master = spark.createDataFrame(
        [(6, 3, 7, "G", "C", "rs7"), (1, 1, 100, "A", "G", "rs10,rs11"), (0, 1, 200, "C", "T", "rs9"),
         (2, 1, 200, "T", "C", "NA"), (3, 2, 5, "A", "AT", "rs5"), (4, 3, 7, "C", "G", None), (5, 3, 7, "G", "C", "rs6")],
        "row_no long, chrom int, pos long, allele1 string, allele2 string, rsids string")
    out = {r["k"]: (r["rsid"], r["mapped"]) for r in V.map_rsid(rows, master).collect()}
    assert out == {1: ("rs10", True), 2: ("rs10", True), 3: ("1:200_C_T", False),
                   4: ("rs5", True), 5: ("rs7", True), 6: ("rs7", True), 7: (None, False)}


def _lift(pos, chrom, blocks):
    hits = []
    for bc, s, e, nc, ns, strand in blocks:
        if bc == chrom and pos is not None and s <= pos <= e:
            hits.append((nc, ns + (e - pos) if strand == "-" else ns + (pos - s)))
    return hits or [(None, None)]


def test_lift_over_matches_interval_scan(spark):
    blocks = [(1, 1, 1_500_000, 1, 101, "+"), (1, 1_400_000, 3_000_000, 2, 50, "-"),
              (2, 10, 20, 2, 1000, "+")]
    rows = [(1, 1, "A", "G"), (1, 1_450_000, "C", "T"), (1, 2_999_999, "G", "A"),
            (1, 3_000_001, "T", "C"), (2, 15, "A", "C"), (2, 21, "A", "C"), (3, 5, "A", "T"),
            (2, None, "A", "T")]
    df = spark.createDataFrame(rows, "chrom int, genpos long, allele0 string, allele1 string")
    bdf = spark.createDataFrame(blocks, "chrom int, start long, end long, new_chrom int, "
                                        "new_start long, strand string")
    got = sorted((r["chrom"], r["genpos"] or -1, r["new_chrom"] or -1, r["new_pos"] or -1,
                  r["new_variant_id"] or "")
                 for r in V.lifted_ids(V.lift_over(df, bdf, bin_size=1_000_000)).collect())
    want = []
    for c, p, a, b in rows:
        for nc, np_ in _lift(p, c, blocks):
            vid = f"{nc}:{np_}_{a}_{b}" if nc is not None else ""
            want.append((c, p or -1, nc or -1, np_ or -1, vid))
    assert got == sorted(want)

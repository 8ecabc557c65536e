"""Multi-signal fine-mapping on z-scores made up for the test from two
planted effects under a known correlation, and colocalisation of signals."""

import numpy as np

from cohortspark.operators import finemap as FM


def _planted(p=30, rho=0.6):
    idx = np.arange(p)
    R = rho ** np.abs(idx[:, None] - idx[None, :])
    b = np.zeros(p)
    b[5], b[20] = 8.0, -6.0
    return R, R @ b


def test_two_planted_effects_give_two_signals():
    R, z = _planted()
    fit = FM.sum_of_single_effects(z, R)
    sigs = FM.signals(fit, R)
    sets = [s["cs"] for s in sigs]
    assert len(sets) == 2
    assert any(5 in s for s in sets) and any(20 in s for s in sets)


def test_spark_groups_and_self_colocalisation(spark):
    R, z = _planted()
    ids = [f"1:{1000 + i}_A_G" for i in range(len(z))]
    rows = [("t1", "lead", "t1", v, float(x)) for v, x in zip(ids, z)]
    rows += [("t1", "lead", "t2", v, float(x)) for v, x in zip(ids, z)]
    key = "locus_trait string, lead_variant string, trait string"
    variants = spark.createDataFrame(rows, f"{key}, variant_id string, z double")
    pairs = [(lt, lv, t, ids[i], ids[j], float(R[i, j]))
             for lt, lv, t in [("t1", "lead", "t1"), ("t1", "lead", "t2")]
             for i in range(len(ids)) for j in range(i + 1, len(ids)) if R[i, j] > 1e-3]
    pdf = spark.createDataFrame(pairs, f"{key}, snp1 string, snp2 string, r double")
    fit = FM.susie_by_group(variants, pdf, ["locus_trait", "lead_variant", "trait"]).cache()
    cs = fit.where("in_cs AND trait = 't1'").toPandas()
    assert set(cs["signal"]) == {1, 2}
    assert {ids[5], ids[20]} <= set(cs["variant_id"])
    own = fit.where("trait = 't1'").drop("trait")
    other = fit.where("trait = 't2'").withColumnRenamed("trait", "trait_b")
    h = FM.coloc_signal_pairs(own, other, ["locus_trait", "lead_variant"]).toPandas()
    same = h[h["signal_a"] == h["signal_b"]]
    assert len(same) == 2 and (same["h4"] > 0.9).all()
    assert np.allclose(h[["h0", "h1", "h2", "h3", "h4"]].sum(axis=1), 1.0)


def test_configuration_search_ranks_planted_pair_first(spark):
    R, z = _planted()
    seen = FM.config_search(z, R, tau2=100.0)
    best = max(seen.items(), key=lambda kv: kv[1][0] + kv[1][1])[0]
    assert best == (5, 20)
    ids = [f"1:{1000 + i}_A_G" for i in range(len(z))]
    key = "locus_trait string, lead_variant string, trait string"
    variants = spark.createDataFrame([("t1", "lead", "t1", v, float(x), 40000)
                                      for v, x in zip(ids, z)],
                                     f"{key}, variant_id string, z double, n long")
    pairs = spark.createDataFrame([("t1", "lead", "t1", ids[i], ids[j], float(R[i, j]))
                                   for i in range(len(ids)) for j in range(i + 1, len(ids))],
                                  f"{key}, snp1 string, snp2 string, r double")
    out = FM.configurations_by_group(variants, pairs, ["locus_trait", "lead_variant", "trait"])
    top = out.orderBy("rank").first()
    assert top["rank"] == 1 and sorted(top["configuration"]) == [ids[5], ids[20]]
    assert out.agg({"posterior": "sum"}).first()[0] <= 1.0 + 1e-9

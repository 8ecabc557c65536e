"""Association scans and scores: linear and logistic scans over proteins,
collinearity and per-person diagnostics, propensity scores and their
balance and threshold metrics, the lag sweep, the lab validation scan,
panel enrichment, principal components, the train/test split, ANOVA
F-ratios, feature selection and ROC / precision-recall summaries.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark import storage
from cohortspark.functions import clinical as C
from cohortspark.functions import pvalues as PV
from cohortspark.functions.frames import attach
from cohortspark.operators import cohort as K
from cohortspark.operators import labs as L
from cohortspark.operators import logistic as LG
from cohortspark.operators import matching
from cohortspark.operators import metrics as MT
from cohortspark.operators.ranking import bh_adjust, rank_normalise, value_positions
from cohortspark.operators.regression import ols_by_group, ols_diagnostics, vif_by_group
from cohortspark.plans import discovery
from cohortspark.plans.cohort_tables import labelled_people, protein_rows
from cohortspark.sources import read_table


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def _people(spark, data_dir) -> DataFrame:
    """Non-withdrawn participants with age and sex, plus male and BMI."""
    return _t(spark, data_dir, "participants").where(
        ~F.col("withdrawn") & F.col("age_at_visit").isNotNull() & F.col("sex").isNotNull()
    ).select("eid", F.col("age_at_visit").alias("age"),
             (F.col("sex") == "Male").cast("double").alias("male"),
             (F.col("sex") == "Female").cast("double").alias("female"),
             C.bmi().alias("bmi"), "weight_kg", "townsend", "hdl_mmol", "ldl_mmol",
             "creatinine_umol")


TRAIT_RESPONSES = ["weight_kg", "townsend", "hdl_mmol", "ldl_mmol", "creatinine_umol"]


def linear_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-normalised trait on rank-normalised protein, adjusted for age,
    sex and BMI (not BMI for weight), per trait and protein."""
    p = _people(spark, data_dir)
    long = p.select("eid", "age", "male", "bmi", F.explode(F.array(*[
        F.struct(F.lit(r).alias("response"), F.col(r).cast("double").alias("y"))
        for r in TRAIT_RESPONSES])).alias("_r")).select("eid", "age", "male", "bmi", "_r.*")
    long = long.where(F.col("y").isNotNull() & (F.col("bmi").isNotNull()
                                                | (F.col("response") == "weight_kg")))
    # a merge join: neither side of long rows is small enough to broadcast
    rows = long.hint("merge").join(protein_rows(spark, data_dir), "eid")
    by = ["response", "field_name"]
    rows = rank_normalise(rows, by, "y", "zy")
    rows = rank_normalise(rows, by, "value", "zx")
    # both model branches read the transformed rows: checkpointing them
    # computes the two rank transforms once
    rows = rows.select(*by, "zy", "zx", "age", "male", "bmi").checkpoint()
    weight = rows.where(F.col("response") == "weight_kg")
    other = rows.where(F.col("response") != "weight_kg")
    a = ols_by_group(weight, by, "zy", ["zx", "age", "male"], report=["zx"])
    b = ols_by_group(other, by, "zy", ["zx", "age", "male", "bmi"], report=["zx"])
    return a.unionByName(b).select("response", "field_name", "n", F.col("zx_est").alias("estimate"),
                                   F.col("zx_se").alias("se"), F.col("zx_p").alias("p"), "adj_r2")


def _labelled_proteins(spark, data_dir) -> DataFrame:
    lab = labelled_people(spark, data_dir).join(_people(spark, data_dir), "eid")
    return protein_rows(spark, data_dir).join(lab, "eid")


def logistic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic association of HCM status with each rank-normalised protein,
    adjusted for age and sex."""
    rows = rank_normalise(_labelled_proteins(spark, data_dir), ["field_name"], "value", "z")
    rows = rows.withColumn("y", F.col("is_case").cast("double"))
    fit = LG.logistic_by_group(rows, ["field_name"], "y", ["z", "age", "male"])
    return fit.select("field_name", "n", F.col("z_est").alias("estimate"), F.col("z_se").alias("se"),
                      F.col("z_p").alias("p"), "status")


VIF_TERMS = ["value", "age_at_visit", "male", "bmi", "pc1", "pc2", "pc3", "pc4", "pc5", "dbp",
             "t2d"]


def collinearity_vif(spark: SparkSession, data_dir: str, limit: float = 5.0) -> DataFrame:
    """VIF of each discovery-model term per protein, flagged above 5."""
    cohort = discovery.labelled_cohort(spark, data_dir).select(
        "eid", "age_at_visit", (F.col("sex") == "Male").cast("double").alias("male"), "bmi",
        "pc1", "pc2", "pc3", "pc4", "pc5", "dbp", F.col("type2_diabetes").cast("double").alias("t2d"))
    rows = protein_rows(spark, data_dir).join(cohort, "eid")
    v = vif_by_group(rows, ["field_name"], VIF_TERMS)
    names = {"value": "protein", "male": "sex", "t2d": "type2_diabetes"}
    term = F.col("term")
    for a, b in names.items():
        term = F.when(F.col("term") == a, F.lit(b)).otherwise(term)
    return v.select("field_name", term.alias("term"), "vif",
                    F.coalesce(F.col("vif") > limit, F.lit(True)).alias("flagged"))


def linear_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted values, standardised residuals, leverage and Cook's distance of
    rank-normalised weight on rank-normalised protein, age and sex."""
    p = _people(spark, data_dir).where(F.col("weight_kg").isNotNull())
    rows = protein_rows(spark, data_dir).join(p, "eid")
    rows = rank_normalise(rows, ["field_name"], "weight_kg", "zy")
    rows = rank_normalise(rows, ["field_name"], "value", "zx")
    return ols_diagnostics(rows, ["field_name"], "zy", ["zx", "age", "male"], ["eid"])


def _labelled_people(spark, data_dir) -> DataFrame:
    return labelled_people(spark, data_dir).join(_people(spark, data_dir), "eid")


def _propensity(spark, data_dir) -> DataFrame:
    rows = _labelled_people(spark, data_dir).withColumn("y", F.col("is_case").cast("double"))
    fit = LG.logistic_by_group(rows, [], "y", ["age", "female"])
    return LG.predict(rows, fit, ["age", "female"])


def propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of being an HCM case given age and sex."""
    return _propensity(spark, data_dir).select("eid", "is_case", "score")


CONTROLS_PER_CASE = [40, 100, 200, 250]


def match_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Controls nearest to each HCM case in the age-sex propensity score, for
    sets of 40 to 250 controls a case."""
    return matching.match_controls(_propensity(spark, data_dir), CONTROLS_PER_CASE)


def covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance of age and sex between cases and controls."""
    rows = _labelled_people(spark, data_dir).select(
        "is_case", F.col("age").alias("age_at_visit"), "female")
    return MT.balance(rows, ["age_at_visit", "female"], "is_case")


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold metrics and Brier score of the age-sex propensity score."""
    return MT.threshold_metrics(_propensity(spark, data_dir), "score", "is_case")


LAGS = list(range(18))


def lag_sweep_scan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Discovery scan with cases diagnosed within 0..17 years of the blood
    sample: one job over all lags (the protein table is read once and the
    lags are exploded on the cohort), BH within lag, and per protein the
    number of lags significant at q <= 0.05.  Writes one table by lag."""
    participants = _t(spark, data_dir, "participants")
    diagnoses = _t(spark, data_dir, "diagnoses")
    cov = K.discovery_covariates(participants).join(
        participants.select("eid", "visit_date"), "eid")
    flags = K.condition_flags(diagnoses).select("eid", "excluded_from_controls")
    first = K.first_condition_date(diagnoses).select("eid", "first_date")
    people = cov.join(flags, "eid", "left").join(first, "eid", "left")
    lag = F.explode(F.array(*[F.lit(x) for x in LAGS])).alias("lag")
    people = people.select("*", lag)
    within = F.datediff("first_date", "visit_date") <= F.col("lag") * F.lit(C.DAYS_PER_YEAR)
    control = ~F.coalesce(F.col("excluded_from_controls"), F.lit(False))
    is_case = F.when(F.coalesce(within, F.lit(False)), True).when(
        control & F.col("first_date").isNull(), False)
    people = people.withColumn("is_case", is_case).where(F.col("is_case").isNotNull())
    measured = protein_rows(spark, data_dir).select("eid").distinct()
    people = people.join(measured, "eid", "left_semi")
    base = cov.join(measured, "eid", "left_semi").withColumn("is_case", F.lit(False))
    levels = discovery.smoking_levels(base)
    design, names = discovery.design_columns(base, levels)
    people_design = people.select("eid", "lag", "is_case").join(design.drop("x_case"), "eid") \
        .withColumn("x_case", F.col("is_case").cast("double"))
    rows = protein_rows(spark, data_dir).join(people_design, "eid")
    res = discovery.discovery_results(rows, names, ["lag", "field_name"])
    res = bh_adjust(res, "p", ["lag"], "q")
    sig = res.groupBy("field_name").agg(F.count_if(F.col("q") <= 0.05).alias("n_lags_sig"))
    out = res.join(sig, "field_name").select(F.col("lag").cast("int"), "field_name", "n_cases",
                                             "log_fc", "p", "q", "n_lags_sig")
    path = storage.job_dir(spark, "lag_sweep", out_dir)
    return storage.write_table(out, path, partition_by=["lag"]).select(
        F.col("lag").cast("int"), "field_name", "n_cases", "log_fc", "p", "q", "n_lags_sig")


VALIDATION_ANALYTES = ["Troponin T", "Natriuretic peptide.B"]
VALIDATION_UNITS = ["nanogram per milliliter", "picogram per milliliter", "nanogram per liter"]


def lab_validation_scan(spark: SparkSession, data_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Validation of cardiac lab markers: cleaned latest values, case vs
    control by rank-normalised regression on age and sex.  Writes the
    harmonised measurements and the dropped-row counts per reason."""
    labs = _t(spark, data_dir, "lab_results")
    base = storage.job_dir(spark, "lab_validation", out_dir)
    h = L.harmonise_labs(labs, analyte_prefixes=VALIDATION_ANALYTES,
                         allowed_units=VALIDATION_UNITS)
    h = storage.write_table(h, f"{base}/harmonised")
    storage.write_table(L.lab_drop_reasons(labs, VALIDATION_ANALYTES,
                                           allowed_units=VALIDATION_UNITS), f"{base}/dropped")
    latest = L.latest_values(h, ["analyte"]).withColumnRenamed("person_id", "eid")
    rows = latest.join(_labelled_people(spark, data_dir), "eid")
    rows = rank_normalise(rows, ["analyte"], "value", "z").withColumn(
        "case", F.col("is_case").cast("double"))
    fit = ols_by_group(rows, ["analyte"], "z", ["case", "age", "male"], report=["case"],
                       sums_out=["case"])
    return fit.select("analyte", "n", F.col("case_sum").cast("long").alias("n_cases"),
                      F.col("case_est").alias("estimate"), F.col("case_se").alias("se"),
                      F.col("case_p").alias("p"))


def panel_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hypergeometric over-representation of discovery hits per assay panel."""
    res = discovery.protein_discovery_scan(spark, data_dir)
    tested = res.where(F.col("p").isNotNull()).select(
        F.lower(F.trim("field_name")).alias("field_name"),
        F.coalesce(F.col("q") <= 0.05, F.lit(False)).alias("hit"))
    panels = _t(spark, data_dir, "protein_panels").select(
        F.trim("panel").alias("panel"), F.lower(F.trim("field_name")).alias("field_name")).distinct()
    universe = tested.join(panels.select("field_name").distinct(), "field_name", "left_semi")
    tot = universe.agg(F.count(F.lit(1)).alias("universe"),
                       F.count_if("hit").alias("n_hits"))
    sets = panels.join(universe, "field_name").groupBy("panel").agg(
        F.count_if("hit").alias("k"), F.count(F.lit(1)).alias("set_size"))
    sets = attach(sets, tot)
    sets = sets.withColumn("p", PV.hypergeom_p("k", "set_size", "n_hits", "universe"))
    return bh_adjust(sets, "p", [], "q").select("panel", "k", "set_size", "n_hits", "universe",
                                                "p", "q")


def pca_scores(spark: SparkSession, data_dir: str, k: int = 3,
               max_missing: float = 0.5) -> DataFrame:
    """Scores on the first three principal components of centred, scaled
    instance-0 proteins over complete rows (MLlib PCA; signs fixed so the
    largest absolute loading is positive)."""
    from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler

    rows = protein_rows(spark, data_dir)
    n_people = read_table(spark, data_dir, "protein_levels").count()
    counts = rows.groupBy("field_name").count().collect()
    feats = sorted(r["field_name"] for r in counts
                   if r["count"] > 0 and (n_people - r["count"]) / n_people <= max_missing)
    wide = rows.where(F.col("field_name").isin(feats)).groupBy("eid").pivot("field_name", feats) \
        .agg(F.first("value")).dropna(subset=feats)
    cols = {f: f"f{i}" for i, f in enumerate(feats)}
    wide = wide.select("eid", *[F.col(f"`{f}`").alias(c) for f, c in cols.items()])
    vec = VectorAssembler(inputCols=list(cols.values()), outputCol="_v").transform(wide)
    scaler = StandardScaler(inputCol="_v", outputCol="_s", withMean=True, withStd=True).fit(vec)
    pca = PCA(k=k, inputCol="_s", outputCol="_pc").fit(scaler.transform(vec))
    pc = pca.pc.toArray()
    signs = [1.0 if pc[abs(pc[:, j]).argmax(), j] >= 0 else -1.0 for j in range(k)]
    mean, std = scaler.mean.toArray(), scaler.std.toArray().copy()  # the model's array is read-only
    std[std == 0] = 1.0  # a constant protein is 0 once centred
    expl = list(pca.explainedVariance.toArray())
    out = [F.col("eid")]
    for j in range(k):
        expr = None
        for i, c in enumerate(cols.values()):
            term = (F.col(c) - float(mean[i])) / float(std[i]) * float(pc[i, j] * signs[j])
            expr = term if expr is None else expr + term
        out.append(expr.alias(f"pc{j + 1}"))
    out += [F.lit(float(expl[j])).alias(f"explained{j + 1}") for j in range(k)]
    return wide.select(*out)


def split_rows(spark: SparkSession, data_dir: str, test_share: float = 0.2,
               seed: int = 42) -> DataFrame:
    """Exactly stratified train/test split of the labelled people with an
    instance-0 value; membership follows a seeded hash of the id."""
    people = labelled_people(spark, data_dir).join(
        protein_rows(spark, data_dir).select("eid").distinct(), "eid", "left_semi")
    keyed = people.withColumn("_h", F.xxhash64(F.lit(seed), F.col("eid")))
    pos = value_positions(keyed, ["is_case"], "_h")
    j = keyed.join(pos.select("is_case", "_h", "_lo", "_n"), ["is_case", "_h"])
    k_test = F.floor(F.col("_n") * test_share + 0.5)
    k_test = F.when((F.col("_n") >= 2) & (k_test < 1), F.lit(1)).otherwise(k_test)
    return j.select("eid", "is_case",
                    F.when(F.col("_lo") <= k_test, "test").otherwise("train").alias("split"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test split, exactly stratified by class, seed 42."""
    return split_rows(spark, data_dir)


def anova_by_protein(rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One-way ANOVA F-ratio and p of each protein (and ``by``) between cases and controls."""
    keys = [*(by or []), "field_name"]
    c, x = F.col("is_case"), F.col("value")
    g = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(c).alias("_n1"), F.count_if(~c).alias("_n0"),
        F.sum(F.when(c, x)).alias("_s1"), F.sum(F.when(~c, x)).alias("_s0"),
        F.sum(x * x).alias("_ss"))
    m1, m0 = F.col("_s1") / F.col("_n1"), F.col("_s0") / F.col("_n0")
    m = (F.col("_s1") + F.col("_s0")) / F.col("n")
    between = F.col("_n1") * (m1 - m) ** 2 + F.col("_n0") * (m0 - m) ** 2
    within = F.col("_ss") - F.col("_n1") * m1 * m1 - F.col("_n0") * m0 * m0
    ok = (F.col("_n1") > 0) & (F.col("_n0") > 0) & (F.col("n") > 2) & (within > 0)
    f = F.when(ok, between / (within / (F.col("n") - 2)))
    g = g.select(*keys, "n", f.alias("f"))
    return g.withColumn("p", F.when(F.col("f").isNotNull(), PV.f_p("f", F.lit(1.0), F.col("n") - 2)))


def anova_f(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA F-ratio per protein between cases and controls."""
    rows = protein_rows(spark, data_dir).join(labelled_people(spark, data_dir), "eid")
    return anova_by_protein(rows)


def select_features(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Top 1% of proteins by F on the training split (ties kept), plus the
    covariates age_at_visit and sex."""
    train = split_rows(spark, data_dir).where(F.col("split") == "train").select("eid", "is_case")
    f = anova_by_protein(protein_rows(spark, data_dir).join(train, "eid")).where(F.col("f").isNotNull())
    n = f.count()
    k = math.ceil(share * n)
    # one row per protein: a ranked result table
    ranked = f.withColumn("rank", F.rank().over(Window.orderBy(F.col("f").desc())))
    kept = ranked.where(F.col("rank") <= k).select(F.col("field_name").alias("feature"), "f",
                                                   F.col("rank").cast("int"))
    cov = spark.createDataFrame([("age_at_visit",), ("sex",)], "feature string").select(
        "feature", F.lit(None).cast("double").alias("f"), F.lit(None).cast("int").alias("rank"))
    return kept.unionByName(cov)


def _ntprobnp_scores(spark, data_dir) -> DataFrame:
    rows = protein_rows(spark, data_dir).where(F.col("field_name") == "ntprobnp")
    return rows.join(labelled_people(spark, data_dir), "eid").select(
        "eid", F.col("value").alias("score"), "is_case")


def roc_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC and both average-precision forms of NT-proBNP for HCM."""
    return MT.roc_pr(_ntprobnp_scores(spark, data_dir), "score", "is_case")


def bootstrap_auc(spark: SparkSession, data_dir: str, reps: int = 1000) -> DataFrame:
    """Bootstrap 95% interval of NT-proBNP's AUC for HCM."""
    return MT.bootstrap_auc(_ntprobnp_scores(spark, data_dir), "score", "is_case", "eid", reps)

"""Cohort tables: assay reshaping, dictionaries, derived covariates, health
records, diagnoses and per-protein descriptive statistics.

Each public function takes ``(spark, data_dir)`` (plus keyword parameters
with study defaults) and returns a DataFrame over the tables in that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark import storage
from cohortspark.functions import clinical as C
from cohortspark.operators import cohort as K
from cohortspark.operators import labs as L
from cohortspark.operators import summaries as S
from cohortspark.operators.ranking import rank_normalise as _rank_normalise
from cohortspark.sources import assay_columns, assay_long as _assay_long, read_assay_wide, read_table


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def protein_rows(spark: SparkSession, data_dir: str, instance: int = 0) -> DataFrame:
    """``(eid, field_name, value)`` of one visit, NaN and null dropped.  The
    assay table has one row per person, so the rows are distinct as they are."""
    return _assay_long(read_assay_wide(spark, data_dir), instance)


def labelled_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-withdrawn participants labelled case or control (``grp``, ``is_case``)."""
    return K.case_control(_t(spark, data_dir, "participants"), _t(spark, data_dir, "diagnoses"))


def labelled_protein_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instance-0 protein rows of labelled people."""
    return protein_rows(spark, data_dir).join(labelled_people(spark, data_dir), "eid")


# Reference SQL of the long assay rows of instance 0 over a ``protein_levels`` view.
ASSAY_LONG_SQL = """
WITH u AS (
  UNPIVOT (SELECT DISTINCT * FROM protein_levels) ON COLUMNS('^olink_instance_0_')
  INTO NAME col VALUE value
), v AS (
  SELECT eid, lower(trim(substr(col, length('olink_instance_0_') + 1))) AS field_name, value
  FROM u WHERE value IS NOT NULL AND NOT isnan(value)
)
SELECT CAST(0 AS INTEGER) AS instance, eid, field_name, value,
       count(*) OVER (PARTITION BY field_name) AS n_measured
FROM v
"""


def assay_long(spark: SparkSession, data_dir: str, instance: int = 0) -> DataFrame:
    """One visit's protein values as long rows with the per-protein count of
    measured values (a grouped count broadcast back, not a window)."""
    rows = protein_rows(spark, data_dir, instance)
    counts = rows.groupBy("field_name").agg(F.count(F.lit(1)).alias("n_measured"))
    return rows.join(counts, "field_name").select(
        F.lit(instance).cast("int").alias("instance"), "eid", "field_name", "value",
        "n_measured")


# Reference SQL of the protein annotation per field name over ``protein_panels``.
FEATURE_DICTIONARY_SQL = """
WITH r AS (
  SELECT DISTINCT lower(trim(field_name)) AS field_name, trim(panel) AS panel, trim(target) AS target,
         trim(gene) AS gene, trim(uniprot) AS uniprot
  FROM protein_panels
)
SELECT field_name,
       first(target ORDER BY panel, target) AS target,
       first(gene ORDER BY panel, gene) AS gene,
       first(uniprot ORDER BY panel, uniprot) AS uniprot,
       list_sort(list_distinct(list(panel))) AS panels
FROM r GROUP BY field_name
"""


def feature_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One annotation row per lower-cased, trimmed field name; the panels it
    appears in, and labels from its alphabetically first panel."""
    p = _t(spark, data_dir, "protein_panels").select(
        F.lower(F.trim("field_name")).alias("field_name"), F.trim("panel").alias("panel"),
        F.trim("target").alias("target"), F.trim("gene").alias("gene"),
        F.trim("uniprot").alias("uniprot")).distinct()
    g = p.groupBy("field_name").agg(
        F.min(F.struct("panel", "target", "gene", "uniprot")).alias("_first"),
        F.array_sort(F.collect_set("panel")).alias("panels"))
    return g.select("field_name", "_first.target", "_first.gene", "_first.uniprot", "panels")


# Reference SQL of the derived baseline covariates over ``participants``.
DERIVED_COVARIATES_SQL = """
WITH p AS (
  SELECT *, coalesce(contains(bp_medication, 'Blood pressure medication'), false) AS bp_med,
         creatinine_umol * 0.011312 AS c
  FROM participants
)
SELECT eid,
  CASE WHEN weight_kg IS NULL OR height_cm IS NULL OR height_cm = 0 THEN NULL
       ELSE weight_kg / power(height_cm / 100, 2) END AS bmi,
  CASE WHEN dia_auto_0 IS NOT NULL OR dia_auto_1 IS NOT NULL
       THEN (coalesce(dia_auto_0, 0) + coalesce(dia_auto_1, 0))
            / (CAST(dia_auto_0 IS NOT NULL AS INTEGER) + CAST(dia_auto_1 IS NOT NULL AS INTEGER))
       WHEN dia_manual_0 IS NOT NULL OR dia_manual_1 IS NOT NULL
       THEN (coalesce(dia_manual_0, 0) + coalesce(dia_manual_1, 0))
            / (CAST(dia_manual_0 IS NOT NULL AS INTEGER) + CAST(dia_manual_1 IS NOT NULL AS INTEGER))
  END + CASE WHEN bp_med THEN 10 ELSE 0 END AS dbp,
  CASE WHEN sys_auto_0 IS NOT NULL OR sys_auto_1 IS NOT NULL
       THEN (coalesce(sys_auto_0, 0) + coalesce(sys_auto_1, 0))
            / (CAST(sys_auto_0 IS NOT NULL AS INTEGER) + CAST(sys_auto_1 IS NOT NULL AS INTEGER))
       WHEN sys_manual_0 IS NOT NULL OR sys_manual_1 IS NOT NULL
       THEN (coalesce(sys_manual_0, 0) + coalesce(sys_manual_1, 0))
            / (CAST(sys_manual_0 IS NOT NULL AS INTEGER) + CAST(sys_manual_1 IS NOT NULL AS INTEGER))
  END + CASE WHEN bp_med THEN 15 ELSE 0 END AS sbp,
  sbp - dbp AS pulse_pressure,
  CASE WHEN c IS NULL OR c = 0 OR sex IS NULL THEN NULL
       WHEN sex = 'Female' THEN 142 * power(least(c / 0.7, 1), -0.241) * power(greatest(c / 0.7, 1), -1.2)
                                * power(0.9938, age_at_visit) * 1.012
       ELSE 142 * power(least(c / 0.9, 1), -0.302) * power(greatest(c / 0.9, 1), -1.2)
                * power(0.9938, age_at_visit) END AS egfr
FROM p
"""


def derived_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """BMI, blood pressures with medication offsets, pulse pressure and eGFR."""
    return K.derived_covariates(_t(spark, data_dir, "participants"))


# Reference SQL of the latest smoking category per person.
SMOKING_STATUS_SQL = """
WITH s AS (
  SELECT DISTINCT person_id, answer, answered_at FROM survey_answers WHERE question = 'Smoking status'
), k AS (
  SELECT person_id, answered_at, lower(answer) AS la FROM s
  WHERE regexp_matches(lower(answer), 'tobacco|smoke|user|yes')
), c AS (
  SELECT person_id, answered_at,
         CASE WHEN contains(la, 'ex') OR contains(la, 'former') THEN 'Former'
              WHEN contains(la, 'never') THEN 'Never'
              WHEN la = 'unknown if ever smoked' THEN NULL
              ELSE 'Current' END AS st
  FROM k
), c2 AS (SELECT * FROM c WHERE st IS NOT NULL),
t AS (SELECT person_id, max(answered_at) AS mt, count(*) AS n FROM c2 GROUP BY person_id),
x AS (
  SELECT c2.person_id, t.mt, t.n, count(DISTINCT c2.st) AS nd, min(c2.st) AS st
  FROM c2 JOIN t ON c2.person_id = t.person_id AND c2.answered_at = t.mt
  GROUP BY c2.person_id, t.mt, t.n
)
SELECT person_id, st AS smoking_status, mt AS answered_at, n AS n_answers FROM x WHERE nd = 1
"""


def smoking_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's latest smoking category from free-text survey answers."""
    return L.smoking_status(_t(spark, data_dir, "survey_answers"))


# Common part of the lab reference SQL: NT-proBNP rows harmonised to ng/mL
# (numeric text, unit factors, default operator, valid range), as ``h``.
HARMONISED_NTPROBNP_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM lab_results
  WHERE analyte = 'Natriuretic peptide.B prohormone N-Terminal [Mass/volume] in Serum or Plasma'
), u AS (
  SELECT *, lower(trim(unit)) AS lu,
         coalesce(value_as_number,
                  CASE WHEN regexp_matches(value_as_text, '[0-9]')
                       THEN TRY_CAST(trim(value_as_text) AS DOUBLE) END) AS v
  FROM r
), f AS (
  SELECT *,
         CASE trim(split_part(lu, ' per ', 1)) WHEN 'picogram' THEN 0.001 WHEN 'nanogram' THEN 1.0
              WHEN 'microgram' THEN 1000.0 WHEN 'milligram' THEN 1e6 WHEN 'gram' THEN 1e9 END AS mf,
         CASE trim(split_part(lu, ' per ', 2)) WHEN 'liter' THEN 0.001 WHEN 'deciliter' THEN 0.01
              WHEN 'milliliter' THEN 1.0 WHEN 'microliter' THEN 1000.0 END AS vf
  FROM u
  WHERE contains(lu, 'per') AND contains(lu, 'liter')
    AND NOT (contains(lu, 'unit') OR contains(lu, 'percent') OR contains(lu, 'thousand')
             OR contains(lu, 'mole'))
), h AS (
  SELECT measurement_id, person_id, v * mf * vf AS value, 'ng/mL' AS unit,
         CASE WHEN operator IS NULL OR operator = 'No matching concept' THEN '=' ELSE operator END
           AS operator,
         measured_at
  FROM f
  WHERE mf IS NOT NULL AND vf IS NOT NULL AND v IS NOT NULL
    AND v * mf * vf >= 0 AND v * mf * vf < 99999
)"""

# Reference SQL of the harmonised NT-proBNP rows.
LAB_HARMONISE_SQL = HARMONISED_NTPROBNP_SQL + """
SELECT * FROM h
"""


def lab_harmonise(spark: SparkSession, data_dir: str, analyte: str = L.NTPROBNP,
                  target_unit: str = "ng/mL", upper_limit: float = L.DEFAULT_UPPER_LIMIT
                  ) -> DataFrame:
    """One analyte's lab rows cleaned to a common unit."""
    h = L.harmonise_labs(_t(spark, data_dir, "lab_results"), [analyte], target_unit, upper_limit)
    return h.select("measurement_id", "person_id", "value", "unit", "operator", "measured_at")


# Reference SQL of each person's latest harmonised NT-proBNP value.
LATEST_MEASUREMENT_SQL = HARMONISED_NTPROBNP_SQL + """
, t AS (SELECT person_id, max(measured_at) AS mt FROM h GROUP BY person_id)
SELECT h.person_id, min(h.measured_at) AS measured_at, median(h.value) AS value,
       count(*) AS n_at_latest
FROM h JOIN t ON h.person_id = t.person_id AND h.measured_at = t.mt
GROUP BY h.person_id
HAVING NOT (bool_or(h.operator = '<') AND bool_or(h.operator = '>'))
"""


def latest_measurement(spark: SparkSession, data_dir: str, analyte: str = L.NTPROBNP,
                       target_unit: str = "ng/mL") -> DataFrame:
    """Each person's latest harmonised value of one analyte."""
    h = L.harmonise_labs(_t(spark, data_dir, "lab_results"), [analyte], target_unit)
    return L.latest_values(h).select("person_id", "measured_at", "value", "n_at_latest")


# Reference SQL of the lab value nearest the visit within 365 days.
NEAREST_OBSERVATION_SQL = """
WITH l AS (
  SELECT DISTINCT person_id, analyte, value_as_number AS value, measured_at
  FROM lab_results WHERE value_as_number IS NOT NULL
), c AS (
  SELECT p.eid, l.analyte, l.value, l.measured_at,
         epoch(l.measured_at) - epoch(CAST(p.visit_date AS TIMESTAMP)) AS gap_s
  FROM participants p JOIN l ON l.person_id = p.eid
  WHERE abs(epoch(l.measured_at) - epoch(CAST(p.visit_date AS TIMESTAMP))) <= 365 * 86400
), r AS (
  SELECT *, min(abs(gap_s)) OVER (PARTITION BY eid, analyte) AS best FROM c
), t AS (
  SELECT eid, analyte, min(measured_at) AS mt FROM r WHERE abs(gap_s) = best GROUP BY eid, analyte
), x AS (
  SELECT r.eid, r.analyte, r.measured_at, r.gap_s, count(DISTINCT r.value) AS nv, min(r.value) AS value
  FROM r JOIN t ON r.eid = t.eid AND r.analyte = t.analyte AND r.measured_at = t.mt
  GROUP BY r.eid, r.analyte, r.measured_at, r.gap_s
)
SELECT eid, analyte, value, measured_at, gap_s / 86400.0 AS gap_days FROM x WHERE nv = 1
"""


def nearest_observation(spark: SparkSession, data_dir: str, window_days: float = 365.0
                        ) -> DataFrame:
    """Raw lab value per participant and analyte nearest to the visit."""
    index = _t(spark, data_dir, "participants").select(
        "eid", F.timestamp_seconds(F.unix_date("visit_date") * 86_400).alias("index_time"))  # 00:00 UTC
    return L.nearest_observation(index, _t(spark, data_dir, "lab_results"), window_days)


# Reference SQL of the first-diagnosis table over a ``diagnoses`` view.
FIRST_DIAGNOSIS_SQL = """
WITH d AS (
  SELECT DISTINCT eid, replace(upper(trim(code)), '.', '') AS code, diag_date, source, recorded_at
  FROM diagnoses
  WHERE diag_date IS NOT NULL AND diag_date >= DATE '1901-01-01'
), f AS (
  SELECT eid, code, min(diag_date) AS first_date, count(*) AS n_records
  FROM d GROUP BY eid, code
)
SELECT f.eid, f.code, f.first_date, f.n_records,
       list_sort(list_distinct(list(d.source))) AS sources
FROM f JOIN d ON f.eid = d.eid AND f.code = d.code AND d.diag_date = f.first_date
GROUP BY f.eid, f.code, f.first_date, f.n_records
"""


def first_diagnosis_table(diagnoses: DataFrame) -> DataFrame:
    """Earliest valid date per person and normalised code, the number of
    distinct records and the sources at the first date."""
    d = diagnoses.select("eid", C.normalise_code("code").alias("code"), "diag_date", "source",
                         "recorded_at").where(C.valid_diag_date("diag_date")).distinct()
    first = d.groupBy("eid", "code").agg(
        F.min("diag_date").alias("first_date"), F.count(F.lit(1)).alias("n_records"))
    at = d.join(first, ["eid", "code"]).where(F.col("diag_date") == F.col("first_date"))
    src = at.groupBy("eid", "code").agg(F.array_sort(F.collect_set("source")).alias("sources"))
    return first.join(src, ["eid", "code"]).select("eid", "code", "first_date", "n_records",
                                                   "sources")


def first_diagnosis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """First-diagnosis table, written (overwrite) and read back."""
    t = first_diagnosis_table(_t(spark, data_dir, "diagnoses"))
    return storage.write_table(t, storage.job_dir(spark, "first_diagnosis", out_dir))


# Reference SQL of the HCM status by the visit, within five years and ever.
DIAGNOSIS_STATUS_SQL = """
WITH m AS (
  SELECT eid, diag_date, source FROM diagnoses
  WHERE starts_with(replace(upper(trim(code)), '.', ''), 'I421')
     OR starts_with(replace(upper(trim(code)), '.', ''), 'I422')
), f AS (
  SELECT eid,
         min(diag_date) FILTER (WHERE diag_date IS NOT NULL AND diag_date >= DATE '1901-01-01')
           AS first_date,
         bool_or(source = 'death_register') AS death_coded
  FROM m GROUP BY eid
)
SELECT p.eid, f.first_date,
  coalesce(f.first_date <= p.visit_date, false) AS prevalent,
  coalesce(date_diff('day', p.visit_date, f.first_date) <= 5 * 365.25, false)
    OR (coalesce(f.death_coded, false)
        AND coalesce(date_diff('day', p.visit_date, p.death_date) <= 5 * 365.25, false)) AS within_lag,
  f.first_date IS NOT NULL AS ever
FROM participants p LEFT JOIN f ON p.eid = f.eid
"""


def diagnosis_status(spark: SparkSession, data_dir: str,
                     prefixes: tuple[str, ...] = C.HCM_PREFIXES, lag_years: float = 5.0
                     ) -> DataFrame:
    """Per participant: diagnosed by the visit, within ``lag_years`` after
    it (or died of it within that time), or ever."""
    return K.diagnosis_status(_t(spark, data_dir, "participants"), _t(spark, data_dir, "diagnoses"), prefixes, lag_years).select(
        "eid", "first_date", "prevalent", "within_lag", "ever")


# Reference SQL of the case-control designs over ``participants`` and ``diagnoses``.
CASE_CONTROL_GROUPS_SQL = """
WITH d AS (SELECT DISTINCT eid, replace(upper(trim(code)), '.', '') AS code FROM diagnoses),
f AS (
  SELECT eid, bool_or(starts_with(code, 'I421') OR starts_with(code, 'I422')) AS disease,
         bool_or(starts_with(code, 'I50')) AS comorbid
  FROM d GROUP BY eid
), p AS (
  SELECT p.eid, coalesce(f.disease, false) AS disease, coalesce(f.comorbid, false) AS comorbid
  FROM participants p LEFT JOIN f ON p.eid = f.eid WHERE NOT p.withdrawn
), g AS (
  SELECT design, eid, disease, comorbid,
         CASE design WHEN 'all' THEN disease
                     WHEN 'disease_only' THEN disease AND NOT comorbid
                     WHEN 'both' THEN disease AND comorbid
                     ELSE comorbid AND NOT disease END AS is_case
  FROM p, (VALUES ('all'), ('disease_only'), ('both'), ('comorbid_only')) t(design)
)
SELECT design, eid, is_case FROM g WHERE is_case OR (NOT disease AND NOT comorbid)
"""


def case_control_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases and controls under the four HCM / heart-failure designs."""
    return K.case_control_designs(_t(spark, data_dir, "participants"),
                                  _t(spark, data_dir, "diagnoses"))


def rank_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blom inverse-normal scores of each protein's instance-0 values."""
    z = _rank_normalise(protein_rows(spark, data_dir), ["field_name"], "value", "z")
    return z.select("eid", "field_name", "z")


# Reference SQL of the z-scores of instance-0 protein values.
STANDARDISE_LEVELS_SQL = """
WITH u AS (UNPIVOT protein_levels ON COLUMNS('^olink_instance_0_') INTO NAME col VALUE x),
v AS (
  SELECT eid, lower(trim(substr(col, length('olink_instance_0_') + 1))) AS field_name, x
  FROM u WHERE NOT isnan(x)
), s AS (
  SELECT field_name, avg(x) AS m, stddev_samp(x) AS sd, count(*) AS n FROM v GROUP BY field_name
)
SELECT v.eid, v.field_name, CASE WHEN s.n >= 2 AND s.sd > 0 THEN (v.x - s.m) / s.sd END AS z
FROM v JOIN s ON v.field_name = s.field_name
"""


def standardise_levels(spark: SparkSession, data_dir: str, log1p: bool = False) -> DataFrame:
    """z-scores of each protein's instance-0 values (sample SD)."""
    rows = protein_rows(spark, data_dir)
    x = F.when(F.col("value") > -1, F.log1p("value")) if log1p else F.col("value")
    rows = rows.select("eid", "field_name", x.alias("x"))
    m = S.moments(rows, ["field_name"], "x")
    j = rows.join(m, "field_name")
    z = F.when((F.col("n") >= 2) & (F.col("sd") > 0), (F.col("x") - F.col("mean")) / F.col("sd"))
    return j.select("eid", "field_name", z.alias("z"))


def hcm_people(diagnoses: DataFrame) -> DataFrame:
    """Distinct eids with a code starting I421 or I422 (any date)."""
    code = C.normalise_code("code")
    return diagnoses.where(C.starts_with_any(code, C.HCM_PREFIXES)).select("eid").distinct()


# Reference SQL of the upper-outlier thresholds and counts per lab analyte.
TRIM_OUTLIERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM lab_results),
u AS (
  SELECT *, lower(trim(unit)) AS lu,
         coalesce(value_as_number,
                  CASE WHEN regexp_matches(value_as_text, '[0-9]')
                       THEN TRY_CAST(trim(value_as_text) AS DOUBLE) END) AS v
  FROM r
), f AS (
  SELECT *,
         CASE trim(split_part(lu, ' per ', 1)) WHEN 'picogram' THEN 0.001 WHEN 'nanogram' THEN 1.0
              WHEN 'microgram' THEN 1000.0 WHEN 'milligram' THEN 1e6 WHEN 'gram' THEN 1e9 END AS mf,
         CASE trim(split_part(lu, ' per ', 2)) WHEN 'liter' THEN 0.001 WHEN 'deciliter' THEN 0.01
              WHEN 'milliliter' THEN 1.0 WHEN 'microliter' THEN 1000.0 END AS vf
  FROM u
  WHERE contains(lu, 'per') AND contains(lu, 'liter')
    AND NOT (contains(lu, 'unit') OR contains(lu, 'percent') OR contains(lu, 'thousand')
             OR contains(lu, 'mole'))
), h AS (
  SELECT analyte, person_id, v * mf * vf AS value, measured_at,
         CASE WHEN operator IS NULL OR operator = 'No matching concept' THEN '=' ELSE operator END
           AS op
  FROM f
  WHERE mf IS NOT NULL AND vf IS NOT NULL AND v IS NOT NULL
    AND v * mf * vf >= 0 AND v * mf * vf < 99999
), t AS (
  SELECT analyte, person_id, max(measured_at) AS mt FROM h GROUP BY analyte, person_id
), lv AS (
  SELECT h.analyte, h.person_id, median(h.value) AS value
  FROM h JOIN t ON h.analyte = t.analyte AND h.person_id = t.person_id AND h.measured_at = t.mt
  GROUP BY h.analyte, h.person_id
  HAVING NOT (bool_or(h.op = '<') AND bool_or(h.op = '>'))
), th AS (
  SELECT analyte, avg(value) + 3 * stddev_samp(value) AS threshold FROM lv GROUP BY analyte
), cases AS (
  SELECT DISTINCT eid FROM diagnoses
  WHERE starts_with(replace(upper(trim(code)), '.', ''), 'I421')
     OR starts_with(replace(upper(trim(code)), '.', ''), 'I422')
)
SELECT lv.analyte, th.threshold,
       count(*) FILTER (WHERE lv.value <= th.threshold) AS n_kept,
       count(*) FILTER (WHERE lv.value > th.threshold) AS n_dropped,
       count(*) FILTER (WHERE lv.value <= th.threshold AND c.eid IS NOT NULL) AS cases_kept,
       count(*) FILTER (WHERE lv.value > th.threshold AND c.eid IS NOT NULL) AS cases_dropped
FROM lv JOIN th ON lv.analyte = th.analyte LEFT JOIN cases c ON lv.person_id = c.eid
GROUP BY lv.analyte, th.threshold
"""


def trim_outliers(spark: SparkSession, data_dir: str, n_sd: float = 3.0) -> DataFrame:
    """Per analyte: upper threshold mean + n_sd * SD of people's latest values,
    and people and HCM cases kept and dropped."""
    h = L.harmonise_labs(_t(spark, data_dir, "lab_results"))
    latest = L.latest_values(h, ["analyte"])
    m = S.moments(latest, ["analyte"], "value").select(
        "analyte", (F.col("mean") + n_sd * F.col("sd")).alias("threshold"))
    cases = hcm_people(_t(spark, data_dir, "diagnoses")).select(
        F.col("eid").alias("person_id"), F.lit(True).alias("_case"))
    j = latest.join(m, "analyte").join(cases, "person_id", "left")
    keep = F.coalesce(F.col("value") <= F.col("threshold"), F.lit(True))
    case = F.coalesce(F.col("_case"), F.lit(False))
    return j.groupBy("analyte").agg(
        F.first("threshold").alias("threshold"),
        F.count_if(keep).alias("n_kept"), F.count_if(~keep).alias("n_dropped"),
        F.count_if(keep & case).alias("cases_kept"), F.count_if(~keep & case).alias("cases_dropped"))


# Reference SQL of the per-column assay QC over ``protein_levels``.
FEATURE_QC_SQL = """
WITH u AS (
  UNPIVOT (SELECT eid, coalesce(COLUMNS('^olink_instance_'), CAST('NaN' AS DOUBLE))
           FROM protein_levels)
  ON COLUMNS('^olink_instance_') INTO NAME col VALUE x
), v AS (
  SELECT CAST(regexp_extract(col, '^olink_instance_([0-9]+)_', 1) AS INTEGER) AS instance,
         regexp_extract(col, '^olink_instance_[0-9]+_(.*)$', 1) AS field_name,
         CASE WHEN isnan(x) THEN NULL ELSE x END AS x
  FROM u
)
SELECT instance, field_name, count(x) AS n, count(DISTINCT x) AS n_distinct, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS sd,
       CASE WHEN avg(x) IS NULL THEN NULL
            ELSE abs(avg(x)) >= 0.5 OR coalesce(stddev_samp(x) >= 2, false) END AS flagged
FROM v GROUP BY instance, field_name
"""


def feature_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, SD, counts and an off-scale flag per protein and visit; every
    assay column appears, with n 0 when it holds no value."""
    wide = read_assay_wide(spark, data_dir)
    parts = []
    catalogue = []
    for inst in (0, 2):
        cols = assay_columns(wide, inst)
        if not cols:
            continue
        catalogue += [(inst, fn) for fn in cols.values()]
        rows = _assay_long(wide, inst)
        parts.append(rows.groupBy("field_name").agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct("value").alias("n_distinct"),
            F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
            .withColumn("instance", F.lit(inst)))
    stats = parts[0]
    for p in parts[1:]:
        stats = stats.unionByName(p)
    cat = spark.createDataFrame(catalogue, "instance int, field_name string").distinct()
    j = cat.join(stats, ["instance", "field_name"], "left")
    flagged = F.when(F.col("mean").isNotNull(),
                     (F.abs("mean") >= 0.5) | F.coalesce(F.col("sd") >= 2, F.lit(False)))
    return j.select("instance", "field_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
                    "mean", "sd", flagged.alias("flagged"))


BASELINE_CATEGORICAL = ["sex", "smoking", "type2_diabetes"]
BASELINE_NUMERIC = ["age_at_visit", "weight_kg", "height_cm", "townsend"]


def baseline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline characteristics per case-control group in text form."""
    p = _t(spark, data_dir, "participants")
    df = p.join(labelled_people(spark, data_dir), "eid")
    return S.baseline_table(df, "grp", BASELINE_CATEGORICAL, BASELINE_NUMERIC) \
            .select("grp", "variable", "summary", "n_nonnull")


# Common part of the per-group quartile reference SQL: non-withdrawn HCM cases
# and controls, instance-0 values ``v`` and quartiles ``q`` per protein and group.
GROUP_QUARTILES_SQL = """
WITH d AS (SELECT eid, replace(upper(trim(code)), '.', '') AS code FROM diagnoses),
f AS (
  SELECT eid, bool_or(starts_with(code, 'I421') OR starts_with(code, 'I422')) AS disease,
         bool_or(starts_with(code, 'I42') OR starts_with(code, 'I50')) AS excluded
  FROM d GROUP BY eid
), g AS (
  SELECT p.eid, CASE WHEN coalesce(f.disease, false) THEN 'case'
                     WHEN NOT coalesce(f.excluded, false) THEN 'control' END AS grp
  FROM participants p LEFT JOIN f ON p.eid = f.eid WHERE NOT p.withdrawn
), u AS (
  UNPIVOT protein_levels ON COLUMNS('^olink_instance_0_') INTO NAME col VALUE x
), v AS (
  SELECT u.eid, lower(trim(substr(col, length('olink_instance_0_') + 1))) AS field_name, x, g.grp
  FROM u JOIN g ON u.eid = g.eid WHERE NOT isnan(x) AND g.grp IS NOT NULL
), q AS (
  SELECT field_name, grp, count(*) AS n, quantile_cont(x, 0.25) AS q1,
         quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY field_name, grp
)"""

# Reference SQL of the median and quartiles per protein and group.
MEDIAN_IQR_SQL = GROUP_QUARTILES_SQL + """
SELECT field_name, grp, n, q1, median, q3 FROM q
"""


def median_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles per instance-0 protein and case-control group."""
    q = S.quartiles(labelled_protein_rows(spark, data_dir), ["field_name", "grp"], "value")
    return q.select("field_name", "grp", "n", "q1", "median", "q3")


# Reference SQL of the cohort flow counts per source table.
COHORT_COUNTS_SQL = """
WITH d AS (SELECT eid, replace(upper(trim(code)), '.', '') AS code FROM diagnoses),
f AS (
  SELECT eid, bool_or(starts_with(code, 'I421') OR starts_with(code, 'I422')) AS disease,
         bool_or(starts_with(code, 'I42') OR starts_with(code, 'I50')) AS excluded
  FROM d GROUP BY eid
), src AS (
  SELECT 'participants' AS source, eid AS id FROM participants
  UNION ALL SELECT 'protein_levels', eid
    FROM (UNPIVOT protein_levels ON COLUMNS('^olink_instance_0_') INTO NAME c VALUE v)
    WHERE NOT isnan(v)
  UNION ALL SELECT 'lab_results', person_id FROM lab_results
  UNION ALL SELECT 'survey_answers', person_id FROM survey_answers
)
SELECT s.source,
       count(DISTINCT CASE WHEN NOT p.withdrawn THEN s.id END) AS n_people,
       count(DISTINCT CASE WHEN NOT p.withdrawn AND coalesce(f.disease, false) THEN s.id END) AS n_cases,
       count(DISTINCT CASE WHEN NOT p.withdrawn AND NOT coalesce(f.excluded, false) THEN s.id END)
         AS n_controls,
       count(DISTINCT CASE WHEN p.eid IS NULL THEN s.id END) AS n_orphans
FROM src s LEFT JOIN participants p ON s.id = p.eid LEFT JOIN f ON s.id = f.eid
GROUP BY s.source
"""


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """People, cases, controls and orphan ids per source table."""
    sources = {
        "participants": _t(spark, data_dir, "participants").select("eid"),
        "protein_levels": protein_rows(spark, data_dir).select("eid"),
        "lab_results": _t(spark, data_dir, "lab_results").select(F.col("person_id").alias("eid")),
        "survey_answers": _t(spark, data_dir, "survey_answers")
        .select(F.col("person_id").alias("eid")),
    }
    ids = None
    for name, df in sources.items():
        part = df.distinct().withColumn("source", F.lit(name))
        ids = part if ids is None else ids.unionByName(part)
    p = _t(spark, data_dir, "participants").select("eid", "withdrawn")
    labels = labelled_people(spark, data_dir).select("eid", "is_case")
    j = ids.join(p, "eid", "left").join(labels, "eid", "left")
    active = F.col("withdrawn").isNotNull() & ~F.col("withdrawn")
    case = F.coalesce(F.col("is_case"), F.lit(False))
    control = F.coalesce(~F.col("is_case"), F.lit(False))
    return j.groupBy("source").agg(
        F.count_distinct(F.when(active, F.col("eid"))).alias("n_people"),
        F.count_distinct(F.when(active & case, F.col("eid"))).alias("n_cases"),
        F.count_distinct(F.when(active & control, F.col("eid"))).alias("n_controls"),
        F.count_distinct(F.when(F.col("withdrawn").isNull(), F.col("eid"))).alias("n_orphans"))


# Reference SQL of the answer shares over a ``survey_answers`` view.
CATEGORY_SHARES_SQL = """
WITH c AS (
  SELECT question, answer, count(*) AS n FROM survey_answers GROUP BY question, answer
)
SELECT question, answer, n, n / sum(n) OVER (PARTITION BY question) AS share,
       CAST(row_number() OVER (PARTITION BY question
                               ORDER BY n DESC, answer ASC NULLS LAST) AS INTEGER) AS rank
FROM c
"""


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, shares and ranks of raw survey answers per question."""
    s = S.category_shares(_t(spark, data_dir, "survey_answers"), ["question"], "answer")
    return s.select("question", "answer", "n", "share", F.col("rank").cast("int"))


# Reference SQL of the 30-bin lab value histograms over ``lab_results``.
VALUE_HISTOGRAM_SQL = """
WITH v AS (SELECT analyte, value_as_number AS x FROM lab_results),
s AS (SELECT analyte, min(x) AS lo, max(x) AS hi FROM v WHERE x IS NOT NULL GROUP BY analyte),
b AS (
  SELECT s.analyte, CAST(r.i AS INTEGER) AS bin, lo + r.i * (hi - lo) / 30 AS lower,
         lo + (r.i + 1) * (hi - lo) / 30 AS upper
  FROM s, range(30) r(i)
), c AS (
  SELECT v.analyte,
         CASE WHEN s.hi = s.lo THEN 0
              ELSE CAST(least(29, floor((x - s.lo) / ((s.hi - s.lo) / 30))) AS INTEGER) END AS bin,
         count(*) AS n
  FROM v JOIN s ON v.analyte = s.analyte WHERE x IS NOT NULL GROUP BY 1, 2
)
SELECT b.analyte, b.bin, b.lower, b.upper, coalesce(c.n, 0) AS n
FROM b LEFT JOIN c ON b.analyte = c.analyte AND b.bin = c.bin
UNION ALL
SELECT analyte, CAST(-1 AS INTEGER), NULL, NULL, count(*) FILTER (WHERE x IS NULL) FROM v GROUP BY analyte
"""


def value_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """30-bin histogram of raw numeric lab values per analyte, with nulls."""
    h = S.histogram(_t(spark, data_dir, "lab_results"), ["analyte"], "value_as_number", bins)
    return h.select("analyte", F.col("bin").cast("int"), "lower", "upper", "n")


def value_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density per instance-0 protein and case-control group."""
    d = S.kernel_density(labelled_protein_rows(spark, data_dir), ["field_name", "grp"], "value")
    return d.select("field_name", "grp", F.col("point").cast("int"), "x", "density")


# Reference SQL of the box-plot statistics per protein and group.
BOX_STATS_SQL = GROUP_QUARTILES_SQL + """
SELECT q.field_name, q.grp, q.q1, q.median, q.q3,
       min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1))
         AS n_outliers
FROM q JOIN v ON q.field_name = v.field_name AND q.grp = v.grp
GROUP BY q.field_name, q.grp, q.q1, q.median, q.q3
"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics per instance-0 protein and case-control group."""
    b = S.box_stats(labelled_protein_rows(spark, data_dir), ["field_name", "grp"], "value")
    return b.select("field_name", "grp", "q1", "median", "q3", "whisker_low", "whisker_high",
                    "n_outliers")


def welch_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch t-test per instance-0 protein between cases and controls."""
    return S.welch_test(labelled_protein_rows(spark, data_dir), ["field_name"], "value") \
        .select("field_name", "n_case", "n_control", "mean_diff", "t", "df", "p")


def rank_sum_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wilcoxon rank-sum test per instance-0 protein with the location shift."""
    return S.rank_sum_test(labelled_protein_rows(spark, data_dir), ["field_name"], "value")


# Reference SQL of the rank correlation of each protein with NT-proBNP.
SPEARMAN_ANCHOR_SQL = """
WITH u AS (UNPIVOT protein_levels ON COLUMNS('^olink_instance_0_') INTO NAME col VALUE x),
v AS (
  SELECT eid, lower(trim(substr(col, length('olink_instance_0_') + 1))) AS field_name, x
  FROM u WHERE NOT isnan(x)
), a AS (SELECT eid, x AS ax FROM v WHERE field_name = 'ntprobnp'),
p AS (
  SELECT v.field_name, v.eid, v.x, a.ax FROM v JOIN a ON v.eid = a.eid WHERE v.field_name <> 'ntprobnp'
), r AS (
  SELECT field_name,
         rank() OVER (PARTITION BY field_name ORDER BY x)
           + (count(*) OVER (PARTITION BY field_name, x) - 1) / 2.0 AS rx,
         rank() OVER (PARTITION BY field_name ORDER BY ax)
           + (count(*) OVER (PARTITION BY field_name, ax) - 1) / 2.0 AS ra
  FROM p
)
SELECT field_name, count(*) AS n,
       CASE WHEN count(*) >= 3 AND stddev_pop(rx) > 0 AND stddev_pop(ra) > 0 THEN corr(rx, ra) END
         AS rho
FROM r GROUP BY field_name
"""


def spearman_anchor(spark: SparkSession, data_dir: str, anchor: str = "ntprobnp") -> DataFrame:
    """Spearman correlation of every instance-0 protein with the anchor."""
    rows = protein_rows(spark, data_dir)
    a = rows.where(F.col("field_name") == anchor).select("eid", F.col("value").alias("_a"))
    others = rows.where(F.col("field_name") != anchor)
    return S.spearman(others.join(a, "eid"), ["field_name"], "value", "_a") \
        .select("field_name", "n", "rho")


def _shortest(x: float) -> str:
    s = repr(float(x))
    return s[:-2] if s.endswith(".0") else s


def upper_quartile_threshold(values: DataFrame, value: str = "value") -> float | None:
    """Upper quartile (interpolated at (n-1)p) rounded to 3 significant
    digits; one number reaches the driver."""
    q = S.exact_quantiles(values, [], value, {"q3": 0.75}).collect()
    if not q or q[0]["q3"] is None:
        return None
    return float(f"{q[0]['q3']:.3g}")


# Reference SQL of the NT-proBNP high/low labels at the rounded upper quartile.
DICHOTOMISE_SQL = """
WITH u AS (UNPIVOT protein_levels ON COLUMNS('^olink_instance_0_') INTO NAME col VALUE x),
v AS (
  SELECT eid, lower(trim(substr(col, length('olink_instance_0_') + 1))) AS field_name, x
  FROM u WHERE NOT isnan(x)
), p AS (SELECT eid, x AS value FROM v WHERE field_name = 'ntprobnp'),
q AS (SELECT quantile_cont(value, 0.75) AS q3 FROM p),
t AS (
  SELECT CASE WHEN q3 = 0 THEN 0.0
              ELSE round(q3, 2 - CAST(floor(log10(abs(q3))) AS INTEGER)) END AS t
  FROM q
)
SELECT p.eid, p.value, t.t AS threshold,
       CASE WHEN p.value >= t.t THEN '>= ' ELSE '< ' END
         || regexp_replace(CAST(t.t AS VARCHAR), '[.]0$', '') AS label
FROM p CROSS JOIN t
"""


def dichotomise(spark: SparkSession, data_dir: str, protein: str = "ntprobnp",
                threshold: float | None = None) -> DataFrame:
    """High or low label per person on one protein against a threshold."""
    rows = protein_rows(spark, data_dir).where(F.col("field_name") == protein)
    t = threshold if threshold is not None else upper_quartile_threshold(rows)
    if t is None:
        return rows.select("eid", "value", F.lit(None).cast("double").alias("threshold"),
                           F.lit(None).cast("string").alias("label"))
    ts = _shortest(t)
    return rows.select("eid", "value", F.lit(float(t)).alias("threshold"),
                       F.when(F.col("value") >= float(t), F.lit(f">= {ts}"))
                       .otherwise(F.lit(f"< {ts}")).alias("label"))


# Reference SQL of the agreed answers over a ``survey_answers`` view.
CONSENSUS_ANSWERS_SQL = """
WITH a AS (
  SELECT person_id, question, nullif(lower(trim(answer)), '') AS a FROM survey_answers
)
SELECT person_id, question,
       CASE WHEN count(DISTINCT a) = 1 THEN min(a) END AS answer,
       count(DISTINCT a) AS n_distinct
FROM a GROUP BY person_id, question
"""


def consensus_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One agreed answer per person and question, null on disagreement."""
    return L.consensus_answers(_t(spark, data_dir, "survey_answers"))

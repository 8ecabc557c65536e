"""Validation of protein findings in health records: the cohort of people with
cardiac laboratory markers.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark import storage
from cohortspark.functions import clinical as C
from cohortspark.operators import cohort as K
from cohortspark.operators import labs as L
from cohortspark.sources import read_table

BIOMARKERS = ["Troponin T", "Natriuretic peptide.B"]
COVARIATE_LABS = {"creatinine": "Creatinine", "hdl": "Cholesterol in HDL", "ldl": "Cholesterol in LDL"}
COMPLETE = ["sex", "townsend", "pc1", "pc2", "pc3", "pc4", "pc5", "bmi", "dbp", "egfr", "hdl", "ldl"]

# Reference SQL of the validation cohort.
VALIDATION_COHORT_SQL = """
WITH lab AS (
  SELECT DISTINCT * FROM lab_results
), unit AS (
  SELECT *, lower(trim(unit)) AS lu,
         coalesce(value_as_number, CASE WHEN regexp_matches(value_as_text, '[0-9]') THEN TRY_CAST(trim(value_as_text) AS DOUBLE) END) AS v,
         starts_with(analyte, 'Troponin T') OR starts_with(analyte, 'Natriuretic peptide.B') AS marker,
         CASE WHEN starts_with(analyte, 'Creatinine') THEN 'creatinine' WHEN starts_with(analyte, 'Cholesterol in HDL') THEN 'hdl'
              WHEN starts_with(analyte, 'Cholesterol in LDL') THEN 'ldl' END AS item
  FROM lab
), ng AS (
  SELECT *, v * CASE trim(split_part(lu, ' per ', 1)) WHEN 'picogram' THEN 0.001 WHEN 'nanogram' THEN 1.0 WHEN 'microgram' THEN 1000.0
                     WHEN 'milligram' THEN 1e6 WHEN 'gram' THEN 1e9 END
              * CASE trim(split_part(lu, ' per ', 2)) WHEN 'liter' THEN 0.001 WHEN 'deciliter' THEN 0.01 WHEN 'milliliter' THEN 1.0
                     WHEN 'microliter' THEN 1000.0 END AS x
  FROM unit WHERE NOT regexp_matches(lu, 'unit|percent|thousand|mole')
), marker AS (
  SELECT analyte, person_id, measured_at, x, operator FROM ng WHERE marker AND x >= 0 AND x < 99999
), last AS (
  SELECT analyte, person_id, max(measured_at) AS t FROM marker GROUP BY ALL
), latest AS (
  SELECT m.analyte, m.person_id AS eid, last.t, median(x) AS value
  FROM marker m JOIN last ON m.analyte = last.analyte AND m.person_id = last.person_id AND m.measured_at = last.t
  GROUP BY ALL HAVING NOT (coalesce(bool_or(operator = '<'), false) AND coalesce(bool_or(operator = '>'), false))
), cov AS (
  SELECT person_id, item, measured_at, min(x / 1e4) AS lo, max(x / 1e4) AS hi
  FROM ng WHERE item IS NOT NULL AND x / 1e4 >= 0 AND x / 1e4 < 99999 GROUP BY ALL
), near AS (
  SELECT l.analyte, l.eid, c.item, c.measured_at AS c_at, CASE WHEN lo = hi THEN lo END AS x,
         row_number() OVER (PARTITION BY l.analyte, l.eid, c.item ORDER BY abs(epoch_us(c.measured_at) - epoch_us(l.t)), c.measured_at) AS rn
  FROM latest l JOIN cov c ON c.person_id = l.eid
), wide AS (
  SELECT analyte, eid, max(x) FILTER (WHERE item = 'creatinine') AS creatinine, max(c_at) FILTER (WHERE item = 'creatinine') AS creatinine_at,
         max(x) FILTER (WHERE item = 'hdl') AS hdl, max(x) FILTER (WHERE item = 'ldl') AS ldl
  FROM near WHERE rn = 1 GROUP BY ALL
), dx AS (
  SELECT eid, min(diag_date) FILTER (WHERE diag_date >= DATE '1901-01-01') AS d, bool_or(source = 'death_register') AS died
  FROM diagnoses WHERE regexp_matches(replace(upper(trim(code)), '.', ''), '^I42[12]') GROUP BY eid
), j AS (
  SELECT l.analyte, l.value, l.t, w.creatinine AS c, w.hdl, w.ldl, dx.d, dx.died, p.*,
         p.age_at_visit + (epoch_us(l.t) - epoch_us(p.visit_date::TIMESTAMP)) / 86400e6 / 365.25 AS age,
         p.age_at_visit + (epoch_us(w.creatinine_at) - epoch_us(p.visit_date::TIMESTAMP)) / 86400e6 / 365.25 AS c_age
  FROM latest l JOIN participants p ON p.eid = l.eid AND NOT p.withdrawn
  LEFT JOIN wide w ON w.analyte = l.analyte AND w.eid = l.eid LEFT JOIN dx ON dx.eid = l.eid
), e AS (
  SELECT *, CASE WHEN c IS NULL OR c = 0 THEN NULL
                 WHEN sex = 'Female' THEN 142 * power(least(c / 0.7, 1), -0.241) * power(greatest(c / 0.7, 1), -1.2) * power(0.9938, c_age) * 1.012
                 WHEN sex = 'Male' THEN 142 * power(least(c / 0.9, 1), -0.302) * power(greatest(c / 0.9, 1), -1.2) * power(0.9938, c_age) END AS egfr
  FROM j
)
SELECT analyte, eid, value, t AS measured_at, age, egfr, hdl, ldl, coalesce(d <= t::DATE, false) AS prevalent,
       coalesce(date_diff('day', t::DATE, d) <= 5 * 365.25, false)
         OR (coalesce(died, false) AND coalesce(date_diff('day', t::DATE, death_date) <= 5 * 365.25, false)) AS within_5y,
       d IS NOT NULL AS ever,
       sex IS NOT NULL AND townsend IS NOT NULL AND pc1 IS NOT NULL AND pc2 IS NOT NULL AND pc3 IS NOT NULL AND pc4 IS NOT NULL
         AND pc5 IS NOT NULL AND weight_kg IS NOT NULL AND coalesce(height_cm, 0) <> 0
         AND coalesce(dia_auto_0, dia_auto_1, dia_manual_0, dia_manual_1) IS NOT NULL
         AND egfr IS NOT NULL AND hdl IS NOT NULL AND ldl IS NOT NULL AS complete
FROM e
"""


def _age_at(instant: Column) -> Column:
    """Age at an instant, from the age at the visit (00:00 UTC of its day)."""
    visit = F.timestamp_seconds(F.unix_date("visit_date") * 86_400)
    return F.col("age_at_visit") + F.timestamp_diff("MICROSECOND", visit, instant) / F.lit(86_400e6 * C.DAYS_PER_YEAR)


def validation_cohort(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each person's latest value of each cardiac biomarker, with the
    covariates and disease status that held at its time.

    Writes the cohort by biomarker, and a report of how many people and cases
    it has before and after dropping those with a missing covariate."""
    labs, diagnoses = read_table(spark, data_dir, "lab_results"), read_table(spark, data_dir, "diagnoses")
    markers = L.latest_values(L.harmonise_labs(labs, target_unit="ng/mL", analyte_prefixes=BIOMARKERS), ["analyte"])
    people = read_table(spark, data_dir, "participants").where("NOT withdrawn").withColumns({"bmi": C.bmi(), "dbp": C.dbp()}).select(
        "eid", "visit_date", "age_at_visit", "death_date", *[c for c in COMPLETE if c not in ("egfr", "hdl", "ldl")])
    index = markers.select("analyte", F.col("person_id").alias("eid"), "value", F.col("measured_at").alias("index_time"))
    item = F.coalesce(*[F.when(F.col("analyte").startswith(prefix), name) for name, prefix in COVARIATE_LABS.items()])
    others = L.harmonise_labs(labs, target_unit="mg/dL", analyte_prefixes=list(COVARIATE_LABS.values())).withColumn("item", item)
    rows = L.nearest_values(index, others, list(COVARIATE_LABS)).join(people, "eid")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("index_time") / 86_400).cast("int"))  # in UTC
    rows = rows.select("*", day.alias("day"), C.egfr_from_mg_per_dl("creatinine.value", _age_at(F.col("creatinine.time"))).alias("egfr"))
    rows = K.diagnosis_status(rows.withColumns({"hdl": F.col("hdl.value"), "ldl": F.col("ldl.value")}), diagnoses, date_col="day")
    complete = F.forall(F.array(*[F.col(c).isNotNull() for c in COMPLETE]), lambda c: c)
    cohort = rows.select("analyte", "eid", "value", F.col("index_time").alias("measured_at"), _age_at(F.col("index_time")).alias("age"),
                         "egfr", "hdl", "ldl", "prevalent", F.col("within_lag").alias("within_5y"), "ever", complete.alias("complete"))
    cohort = storage.write_by(cohort, storage.job_dir(spark, "validation_cohort", out_dir), "analyte")
    storage.write_table(cohort.groupBy("analyte").agg(
        F.count("*").alias("n_people"), F.count_if("ever").alias("n_cases"), F.count_if("complete").alias("n_complete"),
        F.count_if(F.col("complete") & F.col("ever")).alias("n_complete_cases")), storage.job_dir(spark, "validation_report", out_dir))
    return cohort

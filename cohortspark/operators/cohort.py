"""Cohort building: diagnosis flags, case-control labels and covariates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions import clinical as C

# Covariates of the discovery model, in model order.
DISCOVERY_COVARIATES = ["age_at_visit", "sex", "bmi", "pc1", "pc2", "pc3", "pc4", "pc5",
                        "dbp", "type2_diabetes", "smoking"]


def normalised_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Diagnoses with ``code`` normalised (trim, upper case, no dots)."""
    return diagnoses.withColumn("code", C.normalise_code("code"))


def condition_flags(diagnoses: DataFrame, disease=C.HCM_PREFIXES,
                    comorbid=(C.HEART_FAILURE_PREFIX,),
                    control_exclusions=(C.CARDIOMYOPATHY_PREFIX, C.HEART_FAILURE_PREFIX)
                    ) -> DataFrame:
    """Per person with any diagnosis row: ``disease``, ``comorbid`` and
    ``excluded_from_controls`` flags (dates ignored, repeats irrelevant)."""
    code = C.normalise_code("code")
    return diagnoses.groupBy("eid").agg(
        F.bool_or(C.starts_with_any(code, disease)).alias("disease"),
        F.bool_or(C.starts_with_any(code, comorbid)).alias("comorbid"),
        F.bool_or(C.starts_with_any(code, control_exclusions)).alias("excluded_from_controls"),
    )


def case_control(participants: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Non-withdrawn participants labelled ``grp`` 'case' (code starting I421
    or I422) or 'control' (no code starting I42 or I50); others are absent."""
    flags = condition_flags(diagnoses)
    people = participants.where(~F.col("withdrawn")).select("eid")
    j = people.join(flags, "eid", "left")
    disease = F.coalesce(F.col("disease"), F.lit(False))
    excl = F.coalesce(F.col("excluded_from_controls"), F.lit(False))
    grp = F.when(disease, "case").when(~excl, "control")
    return j.select("eid", grp.alias("grp")).where(F.col("grp").isNotNull()) \
            .withColumn("is_case", F.col("grp") == "case")


DESIGNS = ("all", "disease_only", "both", "comorbid_only")


def case_control_designs(participants: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """``(design, eid, is_case)`` for the four designs combining the disease
    (HCM) and the comorbidity (heart failure); controls have neither."""
    flags = condition_flags(diagnoses)
    people = participants.where(~F.col("withdrawn")).select("eid")
    j = people.join(flags, "eid", "left").select(
        "eid",
        F.coalesce("disease", F.lit(False)).alias("d"),
        F.coalesce("comorbid", F.lit(False)).alias("c"),
    )
    case_rule = {
        "all": F.col("d"),
        "disease_only": F.col("d") & ~F.col("c"),
        "both": F.col("d") & F.col("c"),
        "comorbid_only": F.col("c") & ~F.col("d"),
    }
    designs = F.array(*[
        F.struct(F.lit(name).alias("design"),
                 F.when(rule, True).when(~F.col("d") & ~F.col("c"), False).alias("is_case"))
        for name, rule in case_rule.items()
    ])
    return j.select("eid", F.inline(designs)).where(F.col("is_case").isNotNull()) \
            .select("design", "eid", "is_case")


def first_condition_date(diagnoses: DataFrame, prefixes=C.HCM_PREFIXES) -> DataFrame:
    """Earliest valid diag_date (non-null, from 1901) of matching codes per eid,
    with ``death_coded``: whether a matching code came from the death register."""
    code = C.normalise_code("code")
    m = diagnoses.where(C.starts_with_any(code, prefixes))
    return m.groupBy("eid").agg(
        F.min(F.when(C.valid_diag_date("diag_date"), F.col("diag_date"))).alias("first_date"),
        F.bool_or(F.col("source") == "death_register").alias("death_coded"),
    )


def diagnosis_status(rows: DataFrame, diagnoses: DataFrame, prefixes=C.HCM_PREFIXES, lag_years: float = 5.0,
                     date_col: str = "visit_date") -> DataFrame:
    """``rows`` (eid, death_date, ``date_col``) with ``first_date`` of the
    condition and whether it was diagnosed by the row's date, within
    ``lag_years`` after it (or the person died of it by then), or ever."""
    d = first_condition_date(diagnoses, prefixes)
    limit = F.lit(lag_years * C.DAYS_PER_YEAR)
    died = F.coalesce("death_coded", F.lit(False)) & (F.datediff("death_date", date_col) <= limit)
    return rows.join(d, "eid", "left").select(
        *[rows[c] for c in rows.columns], "first_date",
        F.coalesce(F.col("first_date") <= F.col(date_col), F.lit(False)).alias("prevalent"),
        (F.coalesce(F.datediff("first_date", date_col) <= limit, F.lit(False)) | F.coalesce(died, F.lit(False))).alias("within_lag"),
        F.col("first_date").isNotNull().alias("ever"))


def derived_covariates(participants: DataFrame) -> DataFrame:
    """Per participant: bmi, dbp, sbp, pulse pressure and eGFR (own values only)."""
    return participants.select(
        "eid",
        C.bmi().alias("bmi"),
        C.dbp().alias("dbp"),
        C.sbp().alias("sbp"),
        (C.sbp() - C.dbp()).alias("pulse_pressure"),
        C.egfr().alias("egfr"),
    )


def discovery_covariates(participants: DataFrame) -> DataFrame:
    """Non-withdrawn participants with every discovery covariate non-null."""
    cov = participants.where(~F.col("withdrawn")).select(
        "eid", "age_at_visit", "sex", C.bmi().alias("bmi"),
        "pc1", "pc2", "pc3", "pc4", "pc5", C.dbp().alias("dbp"),
        "type2_diabetes", "smoking",
    )
    return cov.dropna(how="any", subset=DISCOVERY_COVARIATES)

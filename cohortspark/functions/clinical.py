"""Column expressions for health-record codes and derived covariates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes of normalised ICD-10 codes that define the study conditions:
# hypertrophic cardiomyopathy (I42.1 obstructive, I42.2 other), any
# cardiomyopathy (I42) and heart failure (I50).
HCM_PREFIXES = ("I421", "I422")
CARDIOMYOPATHY_PREFIX = "I42"
HEART_FAILURE_PREFIX = "I50"

# Dates before this are placeholders, not diagnoses.
FIRST_VALID_DATE = "1901-01-01"

# Administrative end of follow-up.
CENSOR_DATE = "2023-12-31"

# Medication answer that triggers the blood-pressure offsets.
BP_MEDICATION = "Blood pressure medication"

DAYS_PER_YEAR = 365.25


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def trim_space(x) -> Column:
    """Text without leading and trailing white space of any kind, including
    the non-breaking space that copied answers often carry."""
    return F.regexp_replace(_c(x), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def normalise_code(code) -> Column:
    """ICD-10 code trimmed, upper-cased and without dots ('i42.1 ' -> 'I421')."""
    return F.upper(F.regexp_replace(trim_space(code), r"\.", ""))


def starts_with_any(col, prefixes) -> Column:
    col = _c(col)
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | col.startswith(p)
    return cond


def valid_diag_date(col) -> Column:
    col = _c(col)
    return col.isNotNull() & (col >= F.lit(FIRST_VALID_DATE).cast("date"))


def bmi(weight="weight_kg", height="height_cm") -> Column:
    """kg / (cm / 100)²; null when either is null or the height is 0."""
    h = _c(height) / F.lit(100.0)
    return F.try_divide(_c(weight), h * h)


def _mean_non_null(a: Column, b: Column) -> Column:
    n = a.isNotNull().cast("int") + b.isNotNull().cast("int")
    s = F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0))
    return F.when(n > 0, s / n)


def blood_pressure(prefix: str, offset: float, medication="bp_medication") -> Column:
    """Mean of the automated readings, else of the manual ones, plus
    ``offset`` when the medication answer lists blood-pressure medication."""
    auto = _mean_non_null(F.col(f"{prefix}_auto_0"), F.col(f"{prefix}_auto_1"))
    manual = _mean_non_null(F.col(f"{prefix}_manual_0"), F.col(f"{prefix}_manual_1"))
    medicated = F.coalesce(_c(medication).contains(BP_MEDICATION), F.lit(False))
    return F.coalesce(auto, manual) + F.when(medicated, F.lit(offset)).otherwise(F.lit(0.0))


def dbp() -> Column:
    return blood_pressure("dia", 10.0)


def sbp() -> Column:
    return blood_pressure("sys", 15.0)


def egfr(creatinine_umol="creatinine_umol", age="age_at_visit", sex="sex") -> Column:
    """CKD-EPI 2021 creatinine equation, per person, from µmol/L.

    Female: 142·min(c/0.7,1)^−0.241·max(c/0.7,1)^−1.2·0.9938^age·1.012;
    male: 142·min(c/0.9,1)^−0.302·max(c/0.9,1)^−1.2·0.9938^age, with c in
    mg/dL (µmol/L × 0.011312).  Null for a null or zero creatinine or sex.
    """
    return egfr_from_mg_per_dl(_c(creatinine_umol) * F.lit(0.011312), age, sex)


def egfr_from_mg_per_dl(creatinine, age="age_at_visit", sex="sex") -> Column:
    """The equation of :func:`egfr` for creatinine in mg/dL."""
    c = _c(creatinine)
    sx = _c(sex)
    kappa = F.when(sx == "Female", 0.7).when(sx == "Male", 0.9)
    alpha = F.when(sx == "Female", -0.241).when(sx == "Male", -0.302)
    ratio = c / kappa
    val = (F.lit(142.0) * F.pow(F.least(ratio, F.lit(1.0)), alpha)
           * F.pow(F.greatest(ratio, F.lit(1.0)), F.lit(-1.2))
           * F.pow(F.lit(0.9938), _c(age)))
    val = F.when(sx == "Female", val * 1.012).otherwise(val)
    return F.when(c.isNotNull() & (c != 0) & kappa.isNotNull(), val)


def years_between(start, end) -> Column:
    """Days from ``start`` to ``end`` divided by 365.25."""
    return F.datediff(_c(end), _c(start)) / F.lit(DAYS_PER_YEAR)


def add_years(date, years) -> Column:
    """``date`` plus ``years`` × 365.25 days, truncated to whole days."""
    days = F.floor(_c(years) * F.lit(DAYS_PER_YEAR)).cast("int")
    return F.date_add(_c(date), days)

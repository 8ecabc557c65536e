"""Health-record measurements and survey answers.

Lab rows arrive with mixed units, values sometimes only as text, missing
operators and placeholder values.  These operators clean them with built-in
expressions only (no Python per row) and reduce them per person with
grouped aggregates, never a window over one person's whole history, so a
person with a very long record costs a partial aggregate, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from cohortspark.functions.clinical import trim_space

# Lab analytes studied as cardiac markers.
NTPROBNP = "Natriuretic peptide.B prohormone N-Terminal [Mass/volume] in Serum or Plasma"
TROPONIN_T = "Troponin T.cardiac [Mass/volume] in Serum or Plasma"
CREATININE = "Creatinine [Mass/volume] in Serum or Plasma"

# Unit words: mass prefix -> nanograms, volume -> millilitres.
MASS_TO_NANOGRAM = {"picogram": 0.001, "nanogram": 1.0, "microgram": 1000.0,
                    "milligram": 1e6, "gram": 1e9}
VOLUME_TO_MILLILITER = {"liter": 0.001, "deciliter": 0.01, "milliliter": 1.0,
                        "microliter": 1000.0}
# A unit is a mass concentration only with both words and none of the others.
UNIT_REQUIRED = ("per", "liter")
UNIT_EXCLUDED = ("unit", "percent", "thousand", "mole")

DEFAULT_UPPER_LIMIT = 99999.0
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
UNKNOWN = "No matching concept"


def _map(d: dict) -> Column:
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(float(v)))])


def numeric_value(number="value_as_number", text="value_as_text") -> Column:
    """The numeric value, else the text when it is a plain number once trimmed."""
    t = F.trim(F.col(text))
    parsed = F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))
    return F.coalesce(F.col(number), parsed)


def to_nanogram_per_ml(unit="unit") -> Column:
    """Factor that converts a value in ``unit`` to ng/mL; null if the unit
    is not a mass-per-volume unit listed above."""
    u = F.lower(F.trim(F.col(unit)))
    ok = F.lit(True)
    for w in UNIT_REQUIRED:
        ok = ok & u.contains(w)
    for w in UNIT_EXCLUDED:
        ok = ok & ~u.contains(w)
    mass = F.trim(F.substring_index(u, " per ", 1))
    vol = F.trim(F.substring_index(u, "per ", -1))
    factor = F.try_element_at(_map(MASS_TO_NANOGRAM), mass) * \
        F.try_element_at(_map(VOLUME_TO_MILLILITER), vol)
    return F.when(ok & u.contains(" per "), factor)


def harmonise_labs(labs: DataFrame, analytes: list[str] | None = None,
                   target_unit: str = "ng/mL",
                   upper_limit: float = DEFAULT_UPPER_LIMIT,
                   analyte_prefixes: list[str] | None = None,
                   allowed_units: list[str] | None = None) -> DataFrame:
    """Cleaned lab rows: value in ``target_unit`` (ng/mL or mg/dL), operator
    defaulted to '=', 0 <= value < ``upper_limit``; exact repeats once.

    Returns ``measurement_id, person_id, analyte, value, unit, operator,
    measured_at`` and ``_reason`` is not kept: use :func:`lab_drop_reasons`
    to count what was dropped.
    """
    rows = labs.distinct()
    if analytes is not None:
        rows = rows.where(F.col("analyte").isin(list(analytes)))
    if analyte_prefixes is not None:
        cond = F.lit(False)
        for pfx in analyte_prefixes:
            cond = cond | F.col("analyte").startswith(pfx)
        rows = rows.where(cond)
    if allowed_units is not None:
        rows = rows.where(F.lower(F.trim("unit")).isin([u.lower() for u in allowed_units]))
    return _harmonised(rows, target_unit, upper_limit).where(F.col("_reason").isNull()) \
        .drop("_reason")


def _harmonised(rows: DataFrame, target_unit: str, upper_limit: float) -> DataFrame:
    if target_unit not in ("ng/mL", "mg/dL"):
        raise ValueError("target_unit must be 'ng/mL' or 'mg/dL'")
    scale = 1.0 if target_unit == "ng/mL" else 1e-4
    raw = numeric_value()
    factor = to_nanogram_per_ml()
    value = raw * factor * F.lit(scale)
    op = F.when(F.col("operator").isNull() | (F.col("operator") == UNKNOWN), F.lit("=")) \
          .otherwise(F.col("operator"))
    reason = (F.when(raw.isNull(), F.lit("no_numeric_value"))
               .when(factor.isNull(), F.lit("unit_not_convertible"))
               .when((value < 0) | (value >= upper_limit), F.lit("out_of_range")))
    keep = [c for c in rows.columns if c == "_unit_in"]
    return rows.select(
        "measurement_id", "person_id", "analyte", value.alias("value"),
        F.lit(target_unit).alias("unit"), op.alias("operator"), "measured_at",
        reason.alias("_reason"), *keep)


def lab_drop_reasons(labs: DataFrame, analyte_prefixes: list[str],
                     target_unit: str = "ng/mL",
                     upper_limit: float = DEFAULT_UPPER_LIMIT,
                     allowed_units: list[str] | None = None) -> DataFrame:
    """Rows per analyte and reason ('kept' or why dropped), after removing
    exact repeats."""
    cond = F.lit(False)
    for pfx in analyte_prefixes:
        cond = cond | F.col("analyte").startswith(pfx)
    rows = labs.distinct().where(cond)
    h = _harmonised(rows, target_unit, upper_limit)
    if allowed_units is not None:
        ok = F.lower(F.trim("_unit_in")).isin([u.lower() for u in allowed_units])
        h = _harmonised(rows.withColumn("_unit_in", F.col("unit")), target_unit, upper_limit)
        h = h.withColumn("_reason", F.when(~F.coalesce(ok, F.lit(False)),
                                           F.lit("unit_not_allowed")).otherwise(F.col("_reason")))
    return h.groupBy("analyte", F.coalesce("_reason", F.lit("kept")).alias("reason")) \
            .agg(F.count(F.lit(1)).alias("n_rows"))


def latest_values(harmonised: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per person (and ``by``): the latest ``measured_at``, the median value
    at that time and how many rows it rests on; people whose rows at that
    time carry both '<' and '>' are dropped."""
    keys = ["person_id"] + list(by or [])
    latest = harmonised.groupBy(*keys).agg(F.max("measured_at").alias("measured_at"))
    at = harmonised.join(latest, keys + ["measured_at"], "left_semi")
    out = at.groupBy(*keys, "measured_at").agg(
        F.median("value").alias("value"),
        F.count(F.lit(1)).alias("n_at_latest"),
        F.bool_or(F.col("operator") == "<").alias("_lt"),
        F.bool_or(F.col("operator") == ">").alias("_gt"),
    )
    return out.where(~(F.col("_lt") & F.col("_gt"))).drop("_lt", "_gt")


def nearest_observation(index: DataFrame, labs: DataFrame, window_days: float = 365.0,
                        index_col: str = "index_time") -> DataFrame:
    """As-of join: per person and analyte, the raw value measured nearest to
    the person's index time within ``window_days`` (ties: the earlier time);
    a person-analyte pair whose chosen time holds different values drops.

    ``index`` has ``eid`` and ``index_col`` (timestamp).  The join is an
    equi-join on the person id, so it is planned as a shuffled or broadcast
    hash join; the choice is a grouped ``min`` of (|gap|, time).
    """
    rows = labs.where(F.col("value_as_number").isNotNull()).distinct()
    j = rows.join(index, rows.person_id == index.eid, "inner")
    gap = F.timestamp_diff("MICROSECOND", F.col(index_col), F.col("measured_at")) / F.lit(86_400_000_000.0)
    j = j.select("eid", "analyte", F.col("value_as_number").alias("value"), "measured_at",
                 gap.alias("gap_days")).where(F.abs("gap_days") <= window_days)
    best = j.groupBy("eid", "analyte").agg(
        F.min(F.struct(F.abs("gap_days").alias("a"), F.col("measured_at").alias("t")))
        .alias("_best"))
    best = best.select("eid", "analyte", F.col("_best.t").alias("measured_at"))
    chosen = j.join(best, ["eid", "analyte", "measured_at"], "inner")
    out = chosen.groupBy("eid", "analyte", "measured_at").agg(
        F.count_distinct("value").alias("_nv"), F.first("value").alias("value"),
        F.first("gap_days").alias("gap_days"))
    return out.where(F.col("_nv") == 1).select("eid", "analyte", "value", "measured_at",
                                               "gap_days")


def nearest_values(index: DataFrame, labs: DataFrame, items: list[str]) -> DataFrame:
    """As-of join in both directions: ``index`` (eid, index_time and other
    columns) with one struct column for each item, (gap, time, value), of the
    person's measurement nearest in time; at equal gaps the earlier.

    ``labs`` has person_id, item, value and measured_at.  ``value`` is null
    where the chosen time holds different values, the struct where the person
    has no measurement.  Measurements meet each index row of their own person
    once and are reduced by a grouped minimum, so a person with a very long
    record is spread over tasks."""
    at = labs.groupBy("person_id", "item", "measured_at").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    gap = F.abs(F.timestamp_diff("MICROSECOND", F.col("index_time"), F.col("measured_at")))
    found = F.struct(gap.alias("gap"), F.col("measured_at").alias("time"), F.when(F.col("low") == F.col("high"), F.col("low")).alias("value"))
    keys = [index[c] for c in index.columns]
    return index.join(at, index["eid"] == at["person_id"], "left").groupBy(*keys).agg(
        *[F.min(F.when(F.col("item") == i, found)).alias(i) for i in items])


# Smoking answers: kept when they mention any of these words; then mapped
# in this order (first match wins).
SMOKING_KEEP = ("tobacco", "smoke", "user", "yes")
SMOKING_FORMER = ("ex", "former")
SMOKING_NEVER = ("never",)
SMOKING_UNKNOWN = "unknown if ever smoked"


def smoking_category(answer="answer") -> Column:
    """Former, Never or Current from free text; null for answers that are
    dropped (no smoking word, or 'Unknown if ever smoked')."""
    a = F.lower(F.col(answer))
    keep = F.lit(False)
    for w in SMOKING_KEEP:
        keep = keep | a.contains(w)
    former = F.lit(False)
    for w in SMOKING_FORMER:
        former = former | a.contains(w)
    never = F.lit(False)
    for w in SMOKING_NEVER:
        never = never | a.contains(w)
    cat = (F.when(former, "Former").when(never, "Never")
            .when(a == SMOKING_UNKNOWN, F.lit(None).cast("string")).otherwise("Current"))
    return F.when(keep, cat)


def smoking_status(survey: DataFrame) -> DataFrame:
    """Each person's latest smoking category; disagreeing answers at the
    latest time drop the person.  ``n_answers`` counts kept answers."""
    rows = survey.where(F.col("question") == "Smoking status").distinct() \
        .withColumn("smoking_status", smoking_category()) \
        .where(F.col("smoking_status").isNotNull())
    per = rows.groupBy("person_id").agg(
        F.max("answered_at").alias("answered_at"), F.count(F.lit(1)).alias("n_answers"))
    at = rows.join(per.select("person_id", "answered_at"), ["person_id", "answered_at"],
                   "left_semi")
    st = at.groupBy("person_id", "answered_at").agg(
        F.count_distinct("smoking_status").alias("_k"),
        F.first("smoking_status").alias("smoking_status"))
    return st.where(F.col("_k") == 1).join(per, ["person_id", "answered_at"]) \
             .select("person_id", "smoking_status", "answered_at", "n_answers")


def consensus_answers(survey: DataFrame) -> DataFrame:
    """One agreed (trimmed, lower-cased) answer per person and question, or
    null when the non-null answers disagree."""
    norm = F.lower(trim_space("answer"))
    norm = F.when(norm != "", norm)
    g = survey.select("person_id", "question", norm.alias("a")).groupBy(
        "person_id", "question").agg(
        F.count_distinct("a").alias("n_distinct"), F.max("a").alias("_a"))
    return g.select("person_id", "question",
                    F.when(F.col("n_distinct") == 1, F.col("_a")).alias("answer"),
                    "n_distinct")

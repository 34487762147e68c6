"""Typed, validated views of the raw extracts.

Each ``canonical_*`` function turns a conformed raw table into the canonical
table every KPI family reads, and each ``*_quarantine`` function returns the
rows that could not be used, with the reason.  They are narrow projections
plus filters, so Catalyst fuses them into the scan stage of whatever consumes
them; nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffmetrics.functions.columns import (
    clean_label,
    month_start,
    normalize_id,
    normalize_text,
    parse_date,
    resolve_country,
    to_number,
    whole_number_to_int,
)
from staffmetrics.params import ReviewCountryParams

STAFF_PASSTHROUGH = ("country", "country_code", "entity", "job", "age_range", "gender", "contract_type")


def _quarantine(df: DataFrame, checks: list[tuple[Column, str]]) -> DataFrame:
    reasons = F.concat_ws("; ", *[F.when(bad, F.lit(msg)) for bad, msg in checks])
    any_bad = None
    for bad, _ in checks:
        any_bad = bad if any_bad is None else (any_bad | bad)
    return df.filter(any_bad).withColumn("quarantine_reason", reasons)


# ---------------------------------------------------------------- staff_months

def _staff_typed(raw: DataFrame) -> DataFrame:
    return raw.select(
        "row_id",
        normalize_id("employee_id").alias("employee_id"),
        month_start("period").alias("period"),
        *STAFF_PASSTHROUGH,
        parse_date("hire_date", "month_first").alias("hire_date"),
        parse_date("post_date", "month_first").alias("post_date"),
    )


def canonical_staff_months(raw: DataFrame) -> DataFrame:
    """Employee-month panel lines with a clean id and a month; duplicates kept.

    ``period`` is the first day of its month; entry dates are parsed ISO first,
    then month-first.
    """
    typed = _staff_typed(raw)
    return typed.filter(F.col("employee_id").isNotNull() & F.col("period").isNotNull()).select(
        "row_id", "employee_id", "period", "country", "country_code", "entity", "job",
        "age_range", "gender", "contract_type", "hire_date", "post_date",
    )


def staff_months_quarantine(raw: DataFrame) -> DataFrame:
    return _quarantine(raw, [(normalize_id("employee_id").isNull(), "missing employee_id"),
                             (F.col("period").isNull(), "missing period")])


# --------------------------------------------------------------- absence_lines

def _absence_typed(raw: DataFrame) -> DataFrame:
    d = parse_date("absence_date", "day_first")
    return raw.select(
        "row_id",
        "source_file",
        normalize_id("employee_code").alias("employee_id"),
        d.alias("absence_date"),
        month_start(d).alias("period"),
        F.year(d).alias("year"),
        to_number("absence_days").alias("absence_days"),
        clean_label("reason_detail").alias("reason_detail"),
        clean_label("reason_group").alias("reason_group"),
        clean_label("company").alias("absence_entity_raw"),
    )


def canonical_absence(raw: DataFrame) -> DataFrame:
    """One typed row per usable absence line; repeated lines are kept apart."""
    return _absence_typed(raw).filter(F.col("employee_id").isNotNull() & F.col("absence_date").isNotNull())


def absence_quarantine(raw: DataFrame) -> DataFrame:
    return _quarantine(raw, [(normalize_id("employee_code").isNull(), "missing employee_id"),
                             (parse_date("absence_date", "day_first").isNull(), "unparseable absence_date")])


# ------------------------------------------------------------ training_records

def _training_date() -> Column:
    """Session end, else start, else 1 January of the year; a year no calendar has counts as missing."""
    return F.coalesce(
        parse_date("session_end_date"),
        parse_date("session_start_date"),
        F.when(F.col("year").between(1, 9999), F.make_date(F.col("year"), F.lit(1), F.lit(1))),
    )


def _training_typed(raw: DataFrame) -> DataFrame:
    event = _training_date()
    return raw.select(
        "row_id",
        normalize_id("employee_code").alias("employee_id"),
        event.alias("event_date"),
        F.year(event).alias("event_year"),
        to_number("total_training_hours").alias("training_hours"),
        clean_label("status").alias("status"),
        clean_label("session_id").alias("session_id"),
        clean_label("certifications").alias("certifications"),
    )


def canonical_training(raw: DataFrame) -> DataFrame:
    """Training records dated by session end, else start, else 1 January of their year."""
    return _training_typed(raw).filter(F.col("employee_id").isNotNull() & F.col("event_date").isNotNull())


def training_quarantine(raw: DataFrame) -> DataFrame:
    return _quarantine(raw, [(normalize_id("employee_code").isNull(), "missing employee_id"),
                             (_training_date().isNull(), "no usable date")])


# ------------------------------------------------------------------ appraisals

def canonical_appraisals(raw: DataFrame, params: ReviewCountryParams | None = None) -> DataFrame:
    """Review lines with clean ids, integer years and the resolved review country."""
    params = params or ReviewCountryParams()
    raw = raw.withColumn("_employer_norm", normalize_text("legal_employer"))
    return raw.select(
        "row_id",
        normalize_id("employee_ref").alias("employee_id"),
        whole_number_to_int("review_year").alias("year"),
        F.nanvl(F.col("performance_score").cast("double"), F.lit(None).cast("double")).alias("performance_score"),
        "job_title",
        resolve_country(
            "country_code",
            "_employer_norm",
            luxembourg_keywords=params.luxembourg_keywords,
            france_keywords=params.france_keywords,
        ).alias("review_country"),
    )


# ------------------------------------------------------------------- surveys

def survey_year(df: DataFrame) -> Column:
    """Year of a survey: session end, else session start, else response date."""
    return F.year(
        F.coalesce(parse_date("session_end_date"), parse_date("session_start_date"), parse_date("response_date"))
    )


def canonical_quick_surveys(raw: DataFrame) -> DataFrame:
    return raw.select(
        "row_id",
        normalize_id("employee_ref").alias("employee_id"),
        survey_year(raw).alias("year"),
        clean_label("session_id").alias("session_id"),
        F.col("overall_score").cast("double").alias("overall_score"),
    )


def canonical_cold_surveys(raw: DataFrame) -> DataFrame:
    answers = [c for c in raw.columns if c.startswith("answer_")]
    return raw.select(
        "row_id",
        normalize_id("employee_ref").alias("employee_id"),
        survey_year(raw).alias("year"),
        "status",
        *answers,
    )


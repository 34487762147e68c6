"""Attrition risk: score every employee-month and roll the latest month up.

Plan shape: the panel is deduplicated and labelled with windows partitioned by
employee; absence and training are summed per employee-month (map-side partial
aggregation) and attached with a trailing calendar window over the union of
panel rows and events; review scores are attached with one join on employee.
The dataset-wide statistics (quantiles, leave rate, smoothed segment rates) are
small tables joined back; the feature table they are computed from is
materialised once so each statistic does not recompute it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffmetrics.functions.columns import clip, month_start, months_diff, share_of
from staffmetrics.operators.ordered import first_by_row, latest_rows
from staffmetrics.operators.panel import forward_absence_label, trailing_sums
from staffmetrics.operators.stats import (
    discrete_quantiles,
    equal_width_histogram,
    exact_quantiles,
    fallback_positive,
    merged_quantiles,
    quantile_sketches,
)
from staffmetrics.params import RiskParams
from staffmetrics.sources.sinks import materialize

EMPLOYEE_MONTH_COLUMNS = (
    "employee_id", "period", "country_code", "country", "age_range", "gender", "contract_type",
    "hire_date", "post_date", "job", "entity", "tenure_months", "months_in_current_post",
)
RISK_FEATURE_COLUMNS = (
    "employee_id", "period", "tenure_months", "months_in_current_post", "left_next_6m",
    "absence_days_12m", "training_hours_12m", "year", "performance_score",
)
COMPONENTS = (
    "new_joiner_risk", "low_performance_risk", "high_absence_risk", "low_training_risk",
    "long_time_in_post_risk", "segment_risk",
)
RISK_COLUMNS = (
    "employee_id", "period", "country_code", "country", "age_range", "gender", "contract_type",
    "hire_date", "post_date", "job", "entity", "tenure_months", "months_in_current_post", "left_next_6m",
    "absence_days_12m", "training_hours_12m", "year", "performance_score", *COMPONENTS, "risk_score", "risk_band",
)
BANDS = ("Low", "Medium", "High")


# ------------------------------------------------------------------ features

def employee_month(staff: DataFrame) -> DataFrame:
    """One row per employee-month (the first delivered line) with tenure and time in post."""
    first = first_by_row(staff, ["employee_id", "period"], deal_by=["employee_id"])
    return first.select(
        "employee_id", "period", "country_code", "country", "age_range", "gender", "contract_type",
        "hire_date", "post_date", "job", "entity",
        months_diff("hire_date", "period").alias("tenure_months"),
        months_diff("post_date", "period").alias("months_in_current_post"),
    )


def leave_label(emp_month: DataFrame, params: RiskParams | None = None, calendar: DataFrame | None = None) -> DataFrame:
    """(employee_id, period, left_next_6m) for every employee-month."""
    p = params or RiskParams()
    labelled = forward_absence_label(emp_month.select("employee_id", "period"), horizon=p.horizon_months, calendar=calendar)
    return labelled.select("employee_id", "period", "left_next_6m")


def absence_monthly(absence: DataFrame) -> DataFrame:
    """Absence days per employee-month; unusable day counts are 0, negative corrections kept."""
    return absence.groupBy("employee_id", "period").agg(
        F.sum(F.coalesce("absence_days", F.lit(0.0))).alias("absence_days")
    )


def training_monthly(training: DataFrame) -> DataFrame:
    """Training hours per employee-month of the event date, every status included."""
    return training.groupBy("employee_id", month_start("event_date").alias("period")).agg(
        F.sum(F.coalesce("training_hours", F.lit(0.0))).alias("training_hours")
    )


def performance_yearly(appraisals: DataFrame) -> DataFrame:
    """Mean review score per employee-year over complete review lines."""
    return (
        appraisals.filter(
            F.col("employee_id").isNotNull() & F.col("year").isNotNull() & F.col("performance_score").isNotNull()
        )
        .groupBy("employee_id", "year")
        .agg(F.avg("performance_score").alias("performance_score"))
    )


def risk_features(emp_month: DataFrame, absence_m: DataFrame, training_m: DataFrame, perf_y: DataFrame,
                  params: RiskParams | None = None, calendar: DataFrame | None = None) -> DataFrame:
    """Employee-month rows with the forward label, 12-month absence and training
    sums, the period's year and a filled review score.

    The score is that year's, else the employee's mean over years, else the
    median of all employee-year scores.  Missing tenure and time in post are 0.
    All employee_month columns are kept.  ``calendar`` are the panel's observed
    months, if they are known already.
    """
    p = params or RiskParams()
    labelled = forward_absence_label(emp_month, horizon=p.horizon_months, calendar=calendar)
    events = absence_m.select("employee_id", "period", "absence_days", F.lit(None).cast("double").alias("training_hours")) \
        .unionByName(training_m.select("employee_id", "period", F.lit(None).cast("double").alias("absence_days"),
                                       "training_hours"))
    summed = trailing_sums(labelled, events, ["absence_days", "training_hours"], months=p.trailing_months, calendar=calendar)
    # One compact row per employee: yearly scores as a map and their mean (a few entries each).
    per_employee = perf_y.groupBy("employee_id").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "performance_score"))).alias("_scores"),
        F.avg("performance_score").alias("_employee_mean"),
    )
    median = discrete_quantiles(perf_y, "performance_score", [0.5], ["_median"])
    year = F.year("period")
    out = (
        summed.join(per_employee, "employee_id", "left")
        .crossJoin(F.broadcast(median))
        .withColumn("year", year)
        .withColumn(
            "performance_score",
            F.coalesce(F.element_at("_scores", F.col("year")), F.col("_employee_mean"), F.col("_median")),
        )
        .withColumn("tenure_months", F.coalesce("tenure_months", F.lit(0)))
        .withColumn("months_in_current_post", F.coalesce("months_in_current_post", F.lit(0)))
        .drop("_scores", "_employee_mean", "_median")
    )
    return out


# ------------------------------------------------------------------ scoring

def feature_statistics(features: DataFrame, params: RiskParams | None = None) -> DataFrame:
    """One row: p90 of 12-month absence, p75 of 12-month training, global leave rate."""
    p = params or RiskParams()
    return features.agg(
        F.percentile("absence_days_12m", p.absence_quantile).alias("p90_absence_days_12m"),
        F.percentile("training_hours_12m", p.training_quantile).alias("p75_training_hours_12m"),
        F.coalesce(F.avg("left_next_6m"), F.lit(0.0)).alias("global_leave_rate"),
    )


def segment_rates(features: DataFrame, params: RiskParams | None = None) -> DataFrame:
    """Label sum and count of labelled rows per segment with no NULL key part."""
    p = params or RiskParams()
    keys = list(p.segment_keys)
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    return (
        features.filter(complete & F.col("left_next_6m").isNotNull())
        .groupBy(*keys)
        .agg(F.sum("left_next_6m").alias("_seg_sum"), F.count("left_next_6m").alias("_seg_count"))
    )


def score_features(features: DataFrame, stats: DataFrame, segments: DataFrame,
                   params: RiskParams | None = None) -> DataFrame:
    """Add the six clipped components and the weighted risk score."""
    p = params or RiskParams()
    m = float(p.segment_smoothing)
    g = F.col("global_leave_rate")
    seg = F.coalesce((F.col("_seg_sum") + F.lit(m) * g) / (F.col("_seg_count") + F.lit(m)), g)
    comps: dict[str, Column] = {
        "new_joiner_risk": clip((F.lit(p.new_joiner_months) - F.col("tenure_months")) / F.lit(p.new_joiner_months)),
        "low_performance_risk": clip((F.lit(5.0) - F.col("performance_score")) / F.lit(4.0)),
        "high_absence_risk": clip(F.col("absence_days_12m") / fallback_positive("p90_absence_days_12m")),
        "low_training_risk": F.lit(1.0) - clip(F.col("training_hours_12m") / fallback_positive("p75_training_hours_12m")),
        "long_time_in_post_risk": clip(
            (F.col("months_in_current_post") - F.lit(p.post_threshold_months)) / F.lit(p.post_span_months)
        ),
        "segment_risk": seg,
    }
    scored = (
        features.crossJoin(F.broadcast(stats))
        .join(segments, list(p.segment_keys), "left")
        .withColumns(comps)
    )
    total = None
    for w, name in zip(p.weights, COMPONENTS):
        term = F.lit(w) * F.col(name)
        total = term if total is None else total + term
    return scored.withColumn("risk_score", clip(total)).drop(
        "_seg_sum", "_seg_count", "p90_absence_days_12m", "p75_training_hours_12m", "global_leave_rate"
    )


def score_sketches(scored: DataFrame) -> DataFrame:
    """A quantile sketch of the risk scores of each month."""
    return quantile_sketches(scored, "risk_score", ["period"])


def score_band_cuts(scored: DataFrame, params: RiskParams | None = None, sketches: DataFrame | None = None) -> DataFrame:
    """One row: exact q33 and q67 of the risk score over all rows, found with the months' sketches if there are any."""
    p = params or RiskParams()
    lo_q, hi_q = p.band_quantiles
    return exact_quantiles(scored, "risk_score", [lo_q, hi_q], ["q33_risk_score", "q67_risk_score"],
                           p.quantile_sketch_accuracy, sketches)


def band_scores(scored: DataFrame, cuts: DataFrame, params: RiskParams | None = None) -> DataFrame:
    """Low up to q33, Medium up to q67, else High; fixed cuts when q67 <= q33."""
    p = params or RiskParams()
    fb_lo, fb_hi = p.band_fallback_cuts
    degenerate = F.col("q67_risk_score") <= F.col("q33_risk_score")
    lo = F.when(degenerate, F.lit(fb_lo)).otherwise(F.col("q33_risk_score"))
    hi = F.when(degenerate, F.lit(fb_hi)).otherwise(F.col("q67_risk_score"))
    s = F.col("risk_score")
    band = F.when(s <= lo, F.lit("Low")).when(s <= hi, F.lit("Medium")).when(s.isNotNull(), F.lit("High"))
    return scored.crossJoin(F.broadcast(cuts)).withColumn("risk_band", band).drop("q33_risk_score", "q67_risk_score")


def attrition_risk(features: DataFrame, params: RiskParams | None = None) -> DataFrame:
    """Score and band every employee-month of a feature table."""
    p = params or RiskParams()
    feats = materialize(features)
    # A written table has a known size, so Spark broadcasts the segments where they fit and never has to shuffle
    # every employee-month on keys that a head office dominates.
    segments = materialize(segment_rates(feats, p))
    scored = materialize(score_features(feats, feature_statistics(feats, p), segments, p))
    # The cuts are one row: written once, so readers of the banded table do not re-rank the scores.
    cuts = materialize(score_band_cuts(scored, p, materialize(score_sketches(scored))))
    return band_scores(scored, cuts, p).select(*RISK_COLUMNS)


def risk_quantile_stats(risk: DataFrame, params: RiskParams | None = None, sketches: DataFrame | None = None) -> DataFrame:
    """The statistics the score depends on, as one row; the scored table still has the features."""
    p = params or RiskParams()
    return feature_statistics(risk, p).crossJoin(score_band_cuts(risk, p, sketches))


def risk_quantiles_approx(sketches: DataFrame, probs: Sequence[float] = (0.33, 0.67, 0.9)) -> DataFrame:
    """Approximate quantiles of the risk score from the months' sketches alone."""
    q = F.array(*(F.lit(float(x)) for x in probs))
    return merged_quantiles(sketches, probs).select(F.inline(F.arrays_zip(q.alias("q"), F.coalesce("b", F.array()).alias("value"))))


# ------------------------------------------------------------------ roll-ups

def latest_risk_table(risk: DataFrame) -> DataFrame:
    """Rows of the latest panel month, highest score first."""
    return latest_rows(risk, "period").orderBy(F.col("risk_score").desc_nulls_last(), F.col("employee_id").asc())


def _risk_measures() -> list[Column]:
    """Measures over rows of one month, in which every employee has one row."""
    return [
        F.count("employee_id").alias("employees"),
        F.avg("risk_score").alias("avg_risk_score"),
        share_of(F.col("risk_band") == "High").alias("high_risk_share"),
    ]


def group_risk(latest: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Employees, mean score and High share of one month per group with no NULL key part."""
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    return (
        latest.filter(complete)
        .groupBy(*keys)
        .agg(*_risk_measures())
        .orderBy(F.col("avg_risk_score").desc_nulls_last(), F.col("employees").desc(), *[F.col(k).asc() for k in keys])
    )


def risk_trend(risk: DataFrame) -> DataFrame:
    """Per month: employees, mean score, High share and observed leave rate."""
    return risk.groupBy("period").agg(*_risk_measures(), F.avg("left_next_6m").alias("observed_leave_rate"))


def recent_risk_trend(trend: DataFrame, months: int = 12) -> DataFrame:
    """The latest months of the trend, oldest first."""
    return trend.orderBy(F.col("period").desc()).limit(months).orderBy("period")


def _top_key(groups: DataFrame, key: str, out: str) -> DataFrame:
    return groups.orderBy(
        F.col("avg_risk_score").desc_nulls_last(), F.col("employees").desc(), F.col(key).asc()
    ).limit(1).select(F.col(key).alias(out))


def risk_summary(latest: DataFrame, trend: DataFrame, entity_groups: DataFrame, job_groups: DataFrame) -> DataFrame:
    """One row: latest month, mean score, High share, top entity and job, score change."""
    head = latest.agg(
        F.max("period").alias("latest_period"),
        F.avg("risk_score").alias("avg_risk_score"),
        share_of(F.col("risk_band") == "High").alias("high_risk_share"),
    )
    scored_months = trend.filter(F.col("avg_risk_score").isNotNull())
    change = scored_months.agg(
        F.when(
            F.count(F.lit(1)) >= 2, F.max_by("avg_risk_score", "period") - F.min_by("avg_risk_score", "period")
        ).alias("score_change")
    )
    return (
        head.join(_top_key(entity_groups, "entity", "top_entity"), F.lit(True), "left")
        .join(_top_key(job_groups, "job", "top_job"), F.lit(True), "left")
        .crossJoin(change)
        .select("latest_period", "avg_risk_score", "high_risk_share", "top_entity", "top_job", "score_change")
    )


def risk_band_distribution(latest: DataFrame) -> DataFrame:
    """Exactly three rows (Low, Medium, High): employees and share of all latest rows."""
    spark = latest.sparkSession
    bands = spark.createDataFrame([(i, b) for i, b in enumerate(BANDS)], "_order int, risk_band string")
    counts = latest.groupBy("risk_band").agg(F.count(F.lit(1)).alias("_c"))
    total = latest.agg(F.count(F.lit(1)).alias("_total"))
    return (
        bands.join(counts, "risk_band", "left")
        .crossJoin(total)
        .select(
            "_order", "risk_band",
            F.coalesce("_c", F.lit(0)).cast("long").alias("employees"),
            (F.coalesce("_c", F.lit(0)) / F.when(F.col("_total") > 0, F.col("_total"))).alias("share"),
        )
        .orderBy("_order")
        .drop("_order")
    )


def risk_histogram(latest: DataFrame, bins: int = 10) -> DataFrame:
    return equal_width_histogram(latest, "risk_score", bins)


def risk_headline(latest: DataFrame, trend: DataFrame) -> DataFrame:
    """Size, mean score, High count and share of the latest month; last observed leave rate."""
    head = latest.agg(
        F.count(F.lit(1)).alias("employees"),
        F.avg("risk_score").alias("avg_risk_score"),
        F.count_if(F.col("risk_band") == "High").alias("high_risk_count"),
    ).withColumn("high_risk_share", F.col("high_risk_count") / F.when(F.col("employees") > 0, F.col("employees")))
    last_rate = trend.agg(
        F.max_by("observed_leave_rate", F.when(F.col("observed_leave_rate").isNotNull(), F.col("period")))
        .alias("last_observed_leave_rate")
    )
    return head.crossJoin(last_rate).select(
        "employees", "avg_risk_score", "high_risk_count", "high_risk_share", "last_observed_leave_rate"
    )

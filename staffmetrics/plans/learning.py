"""Learning: does training go with better performance?

Each source (training records, immediate and delayed surveys, reviews) is
aggregated to (employee, year) first, then left-joined onto the employee-year
population.  All four right sides are keyed and partitioned the same way, so
the joins chain without re-shuffling the population.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffmetrics.functions.columns import (
    answer_score,
    clip,
    normalize_text,
    row_mean,
    share_of,
    starts_with_flag,
)
from staffmetrics.operators.ordered import dedupe_ordered, latest_rows
from staffmetrics.operators.stats import discrete_quantiles, fallback_positive
from staffmetrics.params import LearningParams

LEARNING_COLUMNS = (
    "employee_id", "year", "country", "entity", "job", "training_hours", "training_count",
    "certification_flag", "quick_review_score", "quick_review_count", "cold_impact_score",
    "cold_review_count", "performance_score", "trained_flag", "training_hours_norm",
    "quick_review_norm", "cold_impact_norm", "learning_to_performance_index",
)


def employee_year(staff: DataFrame) -> DataFrame:
    """One row per employee and year with country, entity and job of the latest line."""
    rows = staff.withColumn("year", F.year("period"))
    last = dedupe_ordered(rows, ["employee_id", "year"], [F.col("period").desc(), F.col("row_id").desc()])
    return last.select("employee_id", "year", "country", "entity", "job")


def training_yearly(training: DataFrame, params: LearningParams | None = None) -> DataFrame:
    """Completed training per employee-year: hours, sessions attended, certification flag."""
    p = params or LearningParams()
    hours = F.coalesce("training_hours", F.lit(0.0))
    rows = training.withColumns({
        "_status_norm": normalize_text("status"),
        "_cert_norm": normalize_text("certifications"),
    })
    keep = F.col("_status_norm").isin(*p.completed_statuses) | (
        (F.col("status").isNull() | (F.col("status") == "")) & (hours > 0)
    )
    return (
        rows.filter(keep)
        .groupBy("employee_id", F.col("event_year").alias("year"))
        .agg(
            F.sum(hours).alias("training_hours"),
            F.count("session_id").alias("training_count"),
            F.max(starts_with_flag("_cert_norm", "yes")).alias("certification_flag"),
        )
    )


def quick_review_yearly(quick: DataFrame) -> DataFrame:
    """Mean immediate-survey score and number of surveys with a session, per employee-year."""
    return (
        quick.filter(F.col("employee_id").isNotNull() & F.col("year").isNotNull() & F.col("overall_score").isNotNull())
        .groupBy("employee_id", "year")
        .agg(F.avg("overall_score").alias("quick_review_score"), F.count("session_id").alias("quick_review_count"))
    )


def cold_review_yearly(cold: DataFrame, params: LearningParams | None = None) -> DataFrame:
    """Mean delayed-survey impact score and number of scored surveys, per employee-year."""
    p = params or LearningParams()
    answers = [c for c in cold.columns if c.startswith("answer_")]
    if not answers:
        raise ValueError("cold survey table has no answer column")
    normed = cold.withColumns({f"_{a}_norm": normalize_text(a) for a in answers + ["status"]})
    scored = normed.withColumns({f"_{a}_score": answer_score(f"_{a}_norm") for a in answers})
    scored = scored.withColumn("_row_score", row_mean([f"_{a}_score" for a in answers]))
    keep = (~F.col("_status_norm").isin(*p.cancelled_cold_statuses)) & F.col("_row_score").isNotNull()
    return (
        scored.filter(keep & F.col("employee_id").isNotNull() & F.col("year").isNotNull())
        .groupBy("employee_id", "year")
        .agg(F.avg("_row_score").alias("cold_impact_score"), F.count(F.lit(1)).alias("cold_review_count"))
    )


def learning_performance(population: DataFrame, training_y: DataFrame, quick_y: DataFrame, cold_y: DataFrame,
                         perf_y: DataFrame, params: LearningParams | None = None) -> DataFrame:
    """Per employee-year: exposure, survey scores, review score and the learning index."""
    p = params or LearningParams()
    keys = ["employee_id", "year"]
    j = (
        population.join(training_y, keys, "left")
        .join(quick_y, keys, "left")
        .join(cold_y, keys, "left")
        .join(perf_y, keys, "left")
    )
    j = j.select(
        "employee_id", "year", "country", "entity", "job",
        F.coalesce("training_hours", F.lit(0.0)).alias("training_hours"),
        F.coalesce(F.col("training_count").cast("double"), F.lit(0.0)).alias("training_count"),
        F.coalesce(F.col("certification_flag").cast("double"), F.lit(0.0)).alias("certification_flag"),
        "quick_review_score",
        F.coalesce(F.col("quick_review_count").cast("double"), F.lit(0.0)).alias("quick_review_count"),
        "cold_impact_score",
        F.coalesce(F.col("cold_review_count").cast("double"), F.lit(0.0)).alias("cold_review_count"),
        "performance_score",
    ).withColumn(
        "trained_flag", ((F.col("training_hours") > 0) | (F.col("training_count") > 0)).cast("int")
    )
    # p95 of positive hours per year: one row per year, a proven small side.
    p95 = discrete_quantiles(
        j.filter(F.col("training_hours") > 0), "training_hours", [p.hours_quantile], ["_p95"], ["year"]
    )
    w_hours, w_cold, w_quick, w_cert = p.weights
    j = j.join(F.broadcast(p95), "year", "left").withColumns({
        "training_hours_norm": F.coalesce(clip(F.col("training_hours") / fallback_positive("_p95")), F.lit(0.0)),
        "quick_review_norm": F.coalesce(clip((F.col("quick_review_score") - 1.0) / 4.0), F.lit(0.0)),
        "cold_impact_norm": F.coalesce(clip(F.col("cold_impact_score")), F.lit(0.0)),
    })
    index = clip(
        F.lit(w_hours) * F.col("training_hours_norm")
        + F.lit(w_cold) * F.col("cold_impact_norm")
        + F.lit(w_quick) * F.col("quick_review_norm")
        + F.lit(w_cert) * F.col("certification_flag")
    )
    return j.withColumn("learning_to_performance_index", index).select(*LEARNING_COLUMNS)


def latest_learning(learning: DataFrame) -> DataFrame:
    return latest_rows(learning, "year").orderBy(
        F.col("learning_to_performance_index").desc_nulls_last(), F.col("employee_id").asc()
    )


def learning_yearly_summary(learning: DataFrame) -> DataFrame:
    return learning.groupBy("year").agg(
        F.count(F.lit(1)).alias("employees"),
        F.avg("trained_flag").alias("trained_share"),
        F.avg("certification_flag").alias("certified_share"),
        F.avg("training_hours").alias("avg_training_hours"),
        F.avg("training_count").alias("avg_training_count"),
        F.avg("quick_review_score").alias("avg_quick_review_score"),
        F.avg("cold_impact_score").alias("avg_cold_impact_score"),
        F.avg("learning_to_performance_index").alias("avg_learning_index"),
        F.avg("performance_score").alias("avg_performance_score"),
        share_of(F.col("performance_score").isNotNull()).alias("performance_coverage"),
    )


COHORT_MEASURES = (
    ("avg_performance", "performance_score"),
    ("avg_learning_index", "learning_to_performance_index"),
    ("avg_training_hours", "training_hours"),
    ("avg_cold_impact_score", "cold_impact_score"),
)


def trained_vs_non_trained(learning: DataFrame) -> DataFrame:
    """Trained and untrained cohorts per year side by side, in one aggregate (no outer join)."""
    aggs = []
    for prefix, flag in (("trained", 1), ("non_trained", 0)):
        in_cohort = F.col("trained_flag") == flag
        n = F.count_if(in_cohort)
        aggs.append(F.when(n > 0, n).alias(f"{prefix}_employees"))
        aggs += [F.avg(F.when(in_cohort, F.col(src))).alias(f"{prefix}_{name}") for name, src in COHORT_MEASURES]
    per_year = learning.filter(F.col("trained_flag").isin(0, 1)).groupBy("year").agg(*aggs)
    return per_year.withColumns({
        "performance_gap_trained_minus_non_trained":
            F.col("trained_avg_performance") - F.col("non_trained_avg_performance"),
        "learning_index_gap_trained_minus_non_trained":
            F.col("trained_avg_learning_index") - F.col("non_trained_avg_learning_index"),
    })


def entity_learning(latest: DataFrame) -> DataFrame:
    return (
        latest.filter(F.col("entity").isNotNull())
        .groupBy("entity")
        .agg(
            F.count(F.lit(1)).alias("employees"),
            F.avg("trained_flag").alias("trained_share"),
            F.avg("learning_to_performance_index").alias("avg_learning_index"),
            F.avg("training_hours").alias("avg_training_hours"),
            F.avg("performance_score").alias("avg_performance_score"),
        )
        .orderBy(F.col("avg_learning_index").desc_nulls_last(), F.col("employees").desc(), F.col("entity").asc())
    )


def training_performance_pairs(learning: DataFrame) -> DataFrame:
    return learning.filter((F.col("training_hours") > 0) & F.col("performance_score").isNotNull()).select(
        "employee_id", "year", "country", "entity", "job", "training_hours", "training_count",
        "performance_score", "learning_to_performance_index",
    )


def training_impact_pairs(learning: DataFrame) -> DataFrame:
    return learning.filter((F.col("training_hours") > 0) & F.col("cold_impact_score").isNotNull()).select(
        "employee_id", "year", "country", "entity", "job", "training_hours", "training_count",
        "cold_impact_score", "learning_to_performance_index",
    )


def pearson(a: str, b: str) -> F.Column:
    """Sample Pearson correlation; NULL with under 2 pairs or a constant side."""
    denom = F.stddev_samp(a) * F.stddev_samp(b)
    return F.when(F.count(F.lit(1)) >= 2, F.covar_samp(a, b) / F.when(denom > 0, denom))


def learning_summary(yearly: DataFrame, cohorts: DataFrame, perf_pairs: DataFrame, impact_pairs: DataFrame,
                     entities: DataFrame) -> DataFrame:
    head = yearly.agg(
        F.max("year").alias("latest_year"),
        F.max_by("avg_learning_index", "year").alias("avg_learning_index"),
        F.max_by("trained_share", "year").alias("trained_share"),
    )
    gap = cohorts.filter(F.col("performance_gap_trained_minus_non_trained").isNotNull()).agg(
        F.max_by("performance_gap_trained_minus_non_trained", "year").alias("performance_gap"),
        F.max("year").alias("gap_year"),
    )
    c1 = perf_pairs.agg(pearson("training_hours", "performance_score").alias("corr_hours_performance"))
    c2 = impact_pairs.agg(pearson("training_hours", "cold_impact_score").alias("corr_hours_cold_impact"))
    top = entities.orderBy(
        F.col("avg_learning_index").desc_nulls_last(), F.col("employees").desc(), F.col("entity").asc()
    ).limit(1).select(F.col("entity").alias("top_entity"))
    return (
        head.crossJoin(gap).crossJoin(c1).crossJoin(c2).join(top, F.lit(True), "left")
        .select("latest_year", "avg_learning_index", "trained_share", "performance_gap", "gap_year",
                "corr_hours_performance", "corr_hours_cold_impact", "top_entity")
    )


def learning_headline(yearly: DataFrame) -> DataFrame:
    return latest_rows(yearly, "year").select(
        "year", "avg_training_hours", "trained_share", "avg_learning_index", "certified_share"
    )

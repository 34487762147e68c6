"""Role cost: is a role's pay in line with its performance?

A role is (country, year, job_norm) with job_norm the normalised job label.
Pay is a role average from the pay survey grid, never an individual salary.
The grid and the review roll-up are sized by the job catalogue, not by the
workforce; the panel side is aggregated to roles before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffmetrics.functions.columns import (
    clip,
    normalize_text,
    nonzero_divide,
    safe_divide,
    share_of,
    weighted_mean_agg,
)
from staffmetrics.operators.labels import with_normalized
from staffmetrics.operators.ordered import dedupe_ordered, latest_rows_with_data
from staffmetrics.params import RoleParams

ROLE = ("country", "year", "job_norm")
ROLE_COLUMNS = (
    "country", "year", "job_norm", "job", "employees_panel", "entities_panel", "headcount", "avg_fixed_salary",
    "avg_variable_salary", "average_total_compensation", "variable_pay_ratio", "median_country_year_compensation",
    "role_compensation_index", "average_role_performance", "performance_score_norm_0_1",
    "median_country_year_role_performance", "normalized_average_role_performance", "role_cost_efficiency",
    "performance_employees", "performance_records", "compensation_match_share", "quadrant",
)
EFFICIENCY_RISK = "High cost + low performance"
STRATEGIC = "High cost + high performance"
RETENTION_RISK = "Low cost + high performance"
UNAVAILABLE = "Data unavailable"


def compensation_long(pay_grid: DataFrame, params: RoleParams | None = None) -> DataFrame:
    """Per role: summed headcount, headcount-weighted salaries, best label, total pay."""
    p = params or RoleParams()
    rows = pay_grid.withColumn("job_norm", normalize_text("job")).filter(
        ~F.col("job_norm").isin(*p.excluded_jobs)
        & (F.col("avg_fixed_salary").isNotNull() | F.col("avg_variable_salary").isNotNull())
    )
    weight = F.coalesce("headcount", F.lit(0.0))
    label_rank = F.struct(
        F.col("headcount").isNotNull(), F.col("headcount"),
        F.col("avg_fixed_salary").isNotNull(), F.col("avg_fixed_salary"),
        -F.col("row_id"),
    )
    per_role = rows.groupBy(*ROLE).agg(
        F.max_by("job", label_rank).alias("job"),
        F.sum(weight).alias("headcount"),
        weighted_mean_agg("avg_fixed_salary", weight).alias("avg_fixed_salary"),
        weighted_mean_agg("avg_variable_salary", weight).alias("avg_variable_salary"),
    )
    total = F.col("avg_fixed_salary") + F.col("avg_variable_salary")
    return per_role.select(
        *ROLE, "job", "headcount", "avg_fixed_salary", "avg_variable_salary",
        total.alias("average_total_compensation"),
        clip(nonzero_divide("avg_variable_salary", total)).alias("variable_pay_ratio"),
    )


def employee_year_roles(staff: DataFrame, params: RoleParams | None = None) -> DataFrame:
    """Panel employee-years of the role-cost countries with their role (latest line of the year).

    Also carries the chosen line's ``row_id``, which orders labels.
    """
    p = params or RoleParams()
    known = staff.filter(F.col("country").isin(*p.countries) & F.col("job").isNotNull())
    rows = with_normalized(known, "job", "job_norm").filter(F.col("job_norm") != "").withColumn("year", F.year("period"))
    last = dedupe_ordered(rows, ["employee_id", "year"], [F.col("period").desc(), F.col("row_id").desc()])
    return last.select("employee_id", "year", "country", "entity", "job", "job_norm", "row_id")


def role_performance(appraisals: DataFrame) -> DataFrame:
    """Mean review score per role (review's own job and country): mean per employee, then per role."""
    rows = appraisals.withColumn("job_norm", normalize_text("job_title")).filter(
        F.col("employee_id").isNotNull() & F.col("year").isNotNull() & F.col("performance_score").isNotNull()
        & F.col("review_country").isNotNull() & (F.col("job_norm") != "")
    ).withColumn("country", F.col("review_country"))
    per_employee = rows.groupBy(*ROLE, "employee_id").agg(
        F.avg("performance_score").alias("_score"),
        F.min_by("job_title", F.struct("employee_id", "row_id")).alias("_label"),
        F.min("row_id").alias("_first_row"),
    )
    return per_employee.groupBy(*ROLE).agg(
        F.avg("_score").alias("average_role_performance"),
        F.count(F.lit(1)).alias("performance_employees"),
        F.count(F.lit(1)).alias("performance_records"),
        F.min_by("_label", F.struct("employee_id", "_first_row")).alias("job_review"),
    )


def role_cost(roles_panel: DataFrame, comp: DataFrame, perf: DataFrame) -> DataFrame:
    """Pay versus performance per panel role, with medians, indices and a quadrant."""
    has_pay = comp.select(*ROLE, F.col("average_total_compensation").isNotNull().alias("_has_pay"))
    panel = roles_panel.join(has_pay, list(ROLE), "left").groupBy(*ROLE).agg(
        F.count_distinct("employee_id").alias("employees_panel"),
        F.count_distinct("entity").alias("entities_panel"),
        F.min_by("job", F.struct("employee_id", "row_id")).alias("_panel_label"),
        share_of(F.coalesce("_has_pay", F.lit(False))).alias("compensation_match_share"),
    )
    j = panel.join(comp.withColumnRenamed("job", "_pay_label"), list(ROLE), "left").join(perf, list(ROLE), "left")
    medians = j.groupBy("country", "year").agg(
        F.median("average_total_compensation").alias("median_country_year_compensation"),
        F.median("average_role_performance").alias("median_country_year_role_performance"),
    )
    j = j.join(medians, ["country", "year"], "left")
    index = safe_divide("average_total_compensation", "median_country_year_compensation")
    norm01 = clip(F.col("average_role_performance") / 5.0)
    normalized = F.coalesce(
        safe_divide("average_role_performance", "median_country_year_role_performance"), norm01 * 2.0
    )
    j = j.withColumns({
        "job": F.coalesce("_pay_label", "_panel_label", "job_review"),
        "role_compensation_index": index,
        "performance_score_norm_0_1": norm01,
        "normalized_average_role_performance": normalized,
    })
    j = j.withColumn(
        "role_cost_efficiency", safe_divide("normalized_average_role_performance", "role_compensation_index")
    )
    idx, perf_n = F.col("role_compensation_index"), F.col("normalized_average_role_performance")
    quadrant = F.when(idx.isNull() | perf_n.isNull(), F.lit(UNAVAILABLE)).otherwise(
        F.concat(
            F.when(idx >= 1, F.lit("High cost")).otherwise(F.lit("Low cost")),
            F.lit(" + "),
            F.when(perf_n >= 1, F.lit("high performance")).otherwise(F.lit("low performance")),
        )
    )
    return j.withColumn("quadrant", quadrant).select(*ROLE_COLUMNS)


def latest_role_cost(roles: DataFrame) -> DataFrame:
    """Rows of the latest year with any performance data (else the latest year)."""
    return latest_rows_with_data(roles, "year", "average_role_performance").orderBy(
        F.col("country").asc(), F.col("role_cost_efficiency").desc_nulls_last(), F.col("job_norm").asc()
    )


def country_year_summary(roles: DataFrame) -> DataFrame:
    return roles.groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("roles"),
        F.sum("employees_panel").alias("employees_panel"),
        F.avg("average_total_compensation").alias("avg_total_compensation"),
        F.median("average_total_compensation").alias("median_total_compensation"),
        F.avg("role_compensation_index").alias("avg_role_compensation_index"),
        F.avg("average_role_performance").alias("avg_role_performance"),
        F.avg("normalized_average_role_performance").alias("avg_normalized_role_performance"),
        F.avg("role_cost_efficiency").alias("avg_role_cost_efficiency"),
        share_of(F.col("average_role_performance").isNotNull()).alias("performance_coverage"),
        share_of(F.col("quadrant") == EFFICIENCY_RISK).alias("efficiency_risk_share"),
        share_of(F.col("quadrant") == RETENTION_RISK).alias("retention_risk_share"),
    )


def quadrant_summary(latest: DataFrame) -> DataFrame:
    return latest.groupBy("country", "quadrant").agg(
        F.count(F.lit(1)).alias("roles"), F.sum("employees_panel").alias("employees_panel")
    )


def join_coverage(roles_panel: DataFrame, comp: DataFrame) -> DataFrame:
    j = roles_panel.join(comp.select(*ROLE, "average_total_compensation"), list(ROLE), "left")
    matched = F.count_if(F.col("average_total_compensation").isNotNull())
    return j.groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("employee_year_rows"),
        F.count_distinct("employee_id").alias("employees"),
        F.count_distinct("job_norm").alias("panel_jobs"),
        (matched / F.count(F.lit(1))).alias("compensation_match_share"),
        matched.alias("matched_employee_year_rows"),
    )


def watch_list(latest: DataFrame, quadrant: str, by: str) -> DataFrame:
    """Latest roles of one quadrant, by ``by`` descending, then panel employees descending."""
    return latest.filter(F.col("quadrant") == quadrant).orderBy(
        F.col(by).desc_nulls_last(), F.col("employees_panel").desc(), F.col("country").asc(), F.col("job_norm").asc()
    )


def efficiency_risk_roles(latest: DataFrame) -> DataFrame:
    return watch_list(latest, EFFICIENCY_RISK, "role_compensation_index")


def strategic_high_value_roles(latest: DataFrame) -> DataFrame:
    return watch_list(latest, STRATEGIC, "role_cost_efficiency")


def retention_risk_roles(latest: DataFrame) -> DataFrame:
    return watch_list(latest, RETENTION_RISK, "role_cost_efficiency")


TREND_MEASURES = (
    "avg_role_compensation_index", "avg_role_cost_efficiency", "avg_normalized_role_performance",
    "efficiency_risk_share", "retention_risk_share",
)


def country_trend_matrix(summary: DataFrame) -> DataFrame:
    """Year x measure rows with one column per country (France, Luxembourg)."""
    long = summary.unpivot(["country", "year"], list(TREND_MEASURES), "measure", "value")
    return long.groupBy("year", "measure").agg(
        F.max(F.when(F.col("country") == "France", F.col("value"))).alias("france"),
        F.max(F.when(F.col("country") == "Luxembourg", F.col("value"))).alias("luxembourg"),
    )


def cost_performance_pairs(latest: DataFrame) -> DataFrame:
    return latest.filter(
        F.col("role_compensation_index").isNotNull() & F.col("normalized_average_role_performance").isNotNull()
    ).select("country", "job_norm", "job", "role_compensation_index", "normalized_average_role_performance",
             "employees_panel", "quadrant")


def _first_job(quadrant: str, by: str) -> Column:
    """The job that leads a watch list, as an aggregate; see ``watch_list``."""
    order = F.struct(F.col(by).isNull(), -F.col(by), -F.col("employees_panel"), F.col("country"), F.col("job_norm"))
    return F.min_by("job", F.when(F.col("quadrant") == quadrant, order))


def _latest_with_data() -> Column:
    """Orders years so that the one ``latest_role_cost`` shows comes last."""
    return F.struct("has_performance", "year")


def role_cost_summary(roles: DataFrame) -> DataFrame:
    """One row on the latest year with performance data, in one pass over the roles of all years."""
    by_year = roles.groupBy("year").agg(
        F.bool_or(F.col("average_role_performance").isNotNull()).alias("has_performance"),
        F.avg("role_cost_efficiency").alias("avg_role_cost_efficiency"),
        F.avg("compensation_match_share").alias("avg_compensation_match_share"),
        _first_job(EFFICIENCY_RISK, "role_compensation_index").alias("top_efficiency_risk_role"),
        _first_job(STRATEGIC, "role_cost_efficiency").alias("top_strategic_role"),
        _first_job(RETENTION_RISK, "role_cost_efficiency").alias("top_retention_risk_role"),
    )
    shown = F.struct(*(c for c in by_year.columns if c != "has_performance"))
    return by_year.agg(F.max_by(shown, _latest_with_data()).alias("shown")).select("shown.*")


def role_cost_headline(roles: DataFrame) -> DataFrame:
    """One row: the latest year with performance data, and the quadrant shares of the latest year of all."""
    by_country = roles.groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("roles"),
        F.bool_or(F.col("average_role_performance").isNotNull()).alias("has_performance"),
        F.sum("role_cost_efficiency").alias("_efficiency"), F.count("role_cost_efficiency").alias("_rated"),
        share_of(F.col("quadrant") == EFFICIENCY_RISK).alias("efficiency_risk_share"),
        share_of(F.col("quadrant") == RETENTION_RISK).alias("retention_risk_share"),
    )
    by_year = by_country.groupBy("year").agg(
        F.sum("roles").alias("roles"),
        F.bool_or("has_performance").alias("has_performance"),
        nonzero_divide(F.sum("_efficiency"), F.sum("_rated")).alias("avg_role_cost_efficiency"),
        F.avg("efficiency_risk_share").alias("efficiency_risk_share"),
        F.avg("retention_risk_share").alias("retention_risk_share"),
    )
    return by_year.agg(
        F.max_by(F.struct("year", "roles", "avg_role_cost_efficiency"), _latest_with_data()).alias("r"),
        F.max_by(F.struct("year", "efficiency_risk_share", "retention_risk_share"), "year").alias("s"),
    ).select(
        F.col("r.year").alias("role_year"), F.coalesce("r.roles", F.lit(0)).cast("long").alias("roles"),
        "r.avg_role_cost_efficiency", F.col("s.year").alias("summary_year"), "s.efficiency_risk_share", "s.retention_risk_share")

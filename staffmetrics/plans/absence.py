"""Absence cost: capacity and value lost to absence, by month, year, entity and reason.

Shape of the job: absence lines are cleaned and summed per employee-month and
reason (map-side partial aggregation shrinks them before the shuffle), joined
once to the panel dimension on (employee, month), and rolled up.  Finance ratios
are one row per year and are broadcast into the roll-ups.  Every ratio is NULL
unless its divisor is strictly positive; lost FTE is days / 220.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffmetrics.functions.columns import safe_divide
from staffmetrics.operators.members import BITS, cells, merged, numbered
from staffmetrics.operators.ordered import last_by_row
from staffmetrics.params import AbsenceParams

FACT_KEYS = ("employee_id", "period", "year", "country", "entity", "job", "reason_group", "reason_detail")
CELL_KEYS = ("period", "year", "entity", "reason_group", "reason_detail")


def absence_standardized(absence: DataFrame, params: AbsenceParams | None = None) -> DataFrame:
    """Absence days per employee, month, source entity and reason.

    NULL or negative days count 0.  The reason group falls back to the detail,
    then to ``Unknown``.  Lines without a source entity are dropped unless
    ``keep_missing_entity`` is set.
    """
    p = params or AbsenceParams()
    days = F.col("absence_days")
    rows = absence.select(
        "employee_id", "period", "year", "absence_entity_raw",
        F.coalesce("reason_group", "reason_detail", F.lit(p.unknown_label)).alias("reason_group"),
        F.coalesce("reason_detail", F.lit(p.unknown_label)).alias("reason_detail"),
        F.when(days.isNull() | (days < 0), F.lit(0.0)).otherwise(days).alias("absence_days"),
    )
    if not p.keep_missing_entity:
        rows = rows.filter(F.col("absence_entity_raw").isNotNull())
    return rows.groupBy(
        "employee_id", "period", "year", "absence_entity_raw", "reason_group", "reason_detail"
    ).agg(F.sum("absence_days").alias("absence_days"))


def panel_dimension(staff: DataFrame, deal_by: Sequence[str] | None = None) -> DataFrame:
    """Country, entity and job per employee-month, the last delivered line winning; ``deal_by`` as in ``last_by_row``."""
    return last_by_row(staff, ["employee_id", "period"], deal_by=deal_by).select(
        "employee_id", "period", "country", "entity", "job"
    )


def absence_fact(standardized: DataFrame, dimension: DataFrame, params: AbsenceParams | None = None) -> DataFrame:
    """Days per employee, month, country, entity, job and reason; days are conserved."""
    p = params or AbsenceParams()
    unknown = F.lit(p.unknown_label)
    joined = standardized.join(
        dimension.withColumnsRenamed({"country": "_country", "entity": "_entity", "job": "_job"}),
        ["employee_id", "period"],
        "left",
    )
    return joined.groupBy(
        "employee_id", "period", "year",
        F.coalesce("_country", unknown).alias("country"),
        F.coalesce("_entity", "absence_entity_raw", unknown).alias("entity"),
        F.coalesce("_job", unknown).alias("job"),
        "reason_group", "reason_detail",
    ).agg(F.sum("absence_days").alias("total_absence_days"))


def _headcount_by_period(dimension: DataFrame) -> DataFrame:
    # The dimension is unique per (employee, month), so a row count is the distinct head count.
    return dimension.groupBy("period").agg(F.count(F.lit(1)).alias("active_employees"))


def absence_cells(fact: DataFrame) -> DataFrame:
    """The fact without its employees' names: days, and who was absent as bits, per month, entity and reason.

    The monthly and yearly roll-ups take it in place of the fact.
    """
    # People of an entity are numbered one after the other, so a cell has few rows.
    employees = fact.groupBy("employee_id").agg(F.min("entity").alias("_home"))
    numbers = numbered(employees, F.col("_home"), F.col("employee_id")).select("employee_id", "number")
    return cells(fact.join(numbers, "employee_id"), CELL_KEYS, ["total_absence_days"])


def _totals(fact: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Days and distinct employees per group, from the fact or from its cells."""
    if BITS in fact.columns:
        return merged(fact, keys, ["total_absence_days"], count)
    return fact.groupBy(*keys).agg(F.sum("total_absence_days").alias("total_absence_days"),
                                   F.count_distinct("employee_id").alias(count))


def monthly_drag(fact: DataFrame, dimension: DataFrame, params: AbsenceParams | None = None) -> DataFrame:
    """For each month with absence: days, absentees and lost FTE, also per panel employee."""
    p = params or AbsenceParams()
    monthly = _totals(fact, ["period", "year"], "employees_with_absence")
    m = monthly.join(_headcount_by_period(dimension), "period", "left")
    lost = F.col("total_absence_days") / p.working_days_per_fte
    return m.select(
        "period", "year", "total_absence_days", "employees_with_absence", "active_employees",
        safe_divide("total_absence_days", "active_employees").alias("absence_days_per_employee"),
        safe_divide("employees_with_absence", "active_employees").alias("employees_with_absence_share"),
        lost.alias("lost_fte"),
        safe_divide(lost, "active_employees").alias("absence_productivity_drag_proxy"),
    )


FINANCE_COLUMNS = ("year", "avg_fte", "hcva", "hcva_per_fte", "hcroi", "revenue_per_fte")


def finance_reference(value: DataFrame, params: AbsenceParams | None = None) -> DataFrame:
    """Value ratios of one finance scope (default ``group``), one row per year."""
    p = params or AbsenceParams()
    return value.filter(F.col("scope") == p.finance_scope).select(*FINANCE_COLUMNS)


def absence_cost(monthly: DataFrame, finance: DataFrame) -> DataFrame:
    """Yearly absence days, lost FTE, productivity drag and estimated value lost."""
    yearly = monthly.groupBy("year").agg(
        F.sum("total_absence_days").alias("total_absence_days"),
        F.sum("lost_fte").alias("lost_fte"),
        F.avg("active_employees").alias("avg_active_employees"),
        F.avg("employees_with_absence").alias("avg_employees_with_absence"),
        F.avg("employees_with_absence_share").alias("avg_absence_share"),
        F.count(F.lit(1)).alias("months_observed"),
    )
    # Finance is one row per year: a proven small side.
    y = yearly.join(F.broadcast(finance), "year", "left")
    fte_for_drag = F.coalesce("avg_fte", "avg_active_employees")
    value_lost = F.col("lost_fte") * F.col("hcva_per_fte")
    return y.select(
        "year", "total_absence_days", "lost_fte", "avg_active_employees", "avg_employees_with_absence",
        "avg_absence_share", "months_observed",
        safe_divide("total_absence_days", "avg_active_employees").alias("absence_days_per_employee"),
        "avg_fte", "hcva", "hcva_per_fte", "hcroi", "revenue_per_fte",
        fte_for_drag.alias("avg_fte_for_drag"),
        safe_divide("lost_fte", fte_for_drag).alias("absence_productivity_drag"),
        value_lost.alias("estimated_value_lost"),
        safe_divide(value_lost, "hcva").alias("estimated_value_lost_share_of_hcva"),
    )


def entity_year_drag(fact: DataFrame, dimension: DataFrame, finance: DataFrame,
                     params: AbsenceParams | None = None) -> DataFrame:
    """Absence cost per year and entity, against the entity's mean monthly headcount."""
    p = params or AbsenceParams()
    by_entity = _totals(fact, ["year", "entity"], "affected_employees")
    # Two levels: distinct employees per entity-month, then their mean over the year's months.
    monthly_heads = (
        dimension.filter(F.col("entity").isNotNull())
        .groupBy("period", "entity")
        .agg(F.count(F.lit(1)).alias("_heads"))
    )
    heads = monthly_heads.groupBy(F.year("period").alias("year"), "entity").agg(
        F.avg("_heads").alias("avg_active_employees")
    )
    lost = F.col("total_absence_days") / p.working_days_per_fte
    out = by_entity.join(heads, ["year", "entity"], "left").join(
        F.broadcast(finance.select("year", "hcva_per_fte")), "year", "left"
    )
    return out.select(
        "year", "entity", "total_absence_days", "affected_employees",
        lost.alias("lost_fte"),
        "avg_active_employees",
        safe_divide("total_absence_days", "avg_active_employees").alias("absence_days_per_employee"),
        safe_divide(lost, "avg_active_employees").alias("absence_drag_proxy"),
        "hcva_per_fte",
        (lost * F.col("hcva_per_fte")).alias("estimated_value_lost"),
    )


def reason_year_drag(fact: DataFrame, finance: DataFrame, reason_col: str,
                     params: AbsenceParams | None = None) -> DataFrame:
    """Absence cost per year and reason (``reason_group`` or ``reason_detail``)."""
    p = params or AbsenceParams()
    by_reason = _totals(fact, ["year", reason_col], "affected_employees")
    lost = F.col("total_absence_days") / p.working_days_per_fte
    out = by_reason.join(F.broadcast(finance.select("year", "hcva_per_fte")), "year", "left")
    return out.select(
        "year", reason_col, "total_absence_days", "affected_employees",
        lost.alias("lost_fte"), "hcva_per_fte",
        (lost * F.col("hcva_per_fte")).alias("estimated_value_lost"),
    )


def at_latest_cost_year(drag: DataFrame, cost: DataFrame, key_col: str) -> DataFrame:
    """Rows of ``drag`` at absence_cost's largest year, costliest first."""
    latest = cost.agg(F.max("year").alias("_y"))
    return drag.join(F.broadcast(latest), F.col("year") == F.col("_y"), "left_semi").orderBy(
        F.col("estimated_value_lost").desc_nulls_last(),
        F.col("total_absence_days").desc_nulls_last(),
        F.col(key_col).asc_nulls_last(),
    )


def top_absence_loads(fact: DataFrame, params: AbsenceParams | None = None) -> DataFrame:
    """The heaviest employee-month-reason loads (default 200), ties broken by the key."""
    p = params or AbsenceParams()
    return fact.orderBy(F.col("total_absence_days").desc(), *[F.col(k).asc() for k in FACT_KEYS]).limit(p.top_loads)


def absence_summary(cost: DataFrame, latest_entity: DataFrame, latest_group: DataFrame) -> DataFrame:
    """One row: latest-year totals, change since the first year, top entity and reason group."""
    s = cost.agg(
        F.max("year").alias("year"),
        F.max_by("total_absence_days", "year").alias("total_absence_days"),
        F.max_by("lost_fte", "year").alias("lost_fte"),
        F.max_by("absence_productivity_drag", "year").alias("absence_productivity_drag"),
        F.max_by("estimated_value_lost", "year").alias("estimated_value_lost"),
        F.min_by("total_absence_days", "year").alias("_days_first"),
        F.min_by("lost_fte", "year").alias("_lost_first"),
        F.count(F.lit(1)).alias("_years"),
    )
    top_entity = _first_key(latest_entity, "entity", "top_entity")
    top_group = _first_key(latest_group, "reason_group", "top_reason_group")
    many = F.col("_years") >= 2
    return (
        s.filter(F.col("year").isNotNull())
        .join(top_entity, F.lit(True), "left")
        .join(top_group, F.lit(True), "left")
        .select(
            "year", "total_absence_days", "lost_fte", "absence_productivity_drag", "estimated_value_lost",
            F.when(many, F.col("total_absence_days") - F.col("_days_first")).alias("days_change"),
            F.when(many, F.col("lost_fte") - F.col("_lost_first")).alias("lost_fte_change"),
            "top_entity", "top_reason_group",
        )
    )


def _first_key(ranked: DataFrame, key_col: str, out_col: str) -> DataFrame:
    """Key of the first row under the latest-drag ordering (a distributed top-1)."""
    return ranked.orderBy(
        F.col("estimated_value_lost").desc_nulls_last(),
        F.col("total_absence_days").desc_nulls_last(),
        F.col(key_col).asc_nulls_last(),
    ).limit(1).select(F.col(key_col).alias(out_col))


def absence_headline(cost: DataFrame) -> DataFrame:
    """Latest-year days, lost FTE, days per employee and value lost."""
    return cost.agg(
        F.max("year").alias("year"),
        F.max_by("total_absence_days", "year").alias("total_absence_days"),
        F.max_by("lost_fte", "year").alias("lost_fte"),
        F.max_by("absence_days_per_employee", "year").alias("absence_days_per_employee"),
        F.max_by("estimated_value_lost", "year").alias("estimated_value_lost"),
    ).filter(F.col("year").isNotNull())

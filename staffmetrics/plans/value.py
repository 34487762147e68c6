"""Value creation: human-capital value added per FTE and return on personnel cost.

Inputs are the P&L summary (``ledger``) and the average-FTE grid (``fte_grid``),
both a few dozen rows per scope.  Every scope is computed at once, with the
scope as a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffmetrics.functions.columns import nonzero_divide, pct_change, to_number, trim_unicode
from staffmetrics.params import ValueParams

VALUE_COLUMNS = (
    "scope", "year", "revenue", "other_operating_costs", "personnel_costs", "avg_fte",
    "hcva", "hcva_per_fte", "hcroi", "revenue_per_fte",
)


def pnl_long(ledger: DataFrame, params: ValueParams | None = None) -> DataFrame:
    """(scope, year, line, value) for the three P&L lines; costs as positive amounts.

    Non-numeric cells (``n.a.``) are dropped; repeated copies of a line collapse.
    """
    p = params or ValueParams()
    metric = trim_unicode("metric")
    line = (
        F.when(metric == p.revenue_metric, F.lit("revenue"))
        .when(metric == p.other_costs_metric, F.lit("other_operating_costs"))
        .when(metric == p.personnel_costs_metric, F.lit("personnel_costs"))
    )
    value = to_number("value_raw")
    return (
        ledger.filter(F.col("scope").isin(*p.scopes))
        .select("scope", "year", line.alias("line"), value.alias("value"))
        .filter(F.col("line").isNotNull() & F.col("value").isNotNull())
        .select(
            "scope", "year", "line",
            F.when(F.col("line") == "revenue", F.col("value")).otherwise(F.abs("value")).alias("value"),
        )
        .distinct()
    )


def average_fte(fte_grid: DataFrame, params: ValueParams | None = None) -> DataFrame:
    """(scope, year, avg_fte) from the FTE grid; non-numeric cells (``n/d``) dropped."""
    p = params or ValueParams()
    return (
        fte_grid.filter(F.col("scope").isin(*p.scopes))
        .select("scope", "year", to_number("avg_fte").alias("avg_fte"))
        .filter(F.col("avg_fte").isNotNull())
        .distinct()
    )


def _require_fte(fte: DataFrame, scopes: tuple[str, ...]) -> None:
    """Fail when a scope has no FTE value; the table has a few rows."""
    missing = set(scopes) - {r["scope"] for r in fte.select("scope").distinct().collect()}
    if missing:
        raise ValueError(f"no average FTE value for scope(s): {', '.join(sorted(missing))}")


def _one_value(value: str) -> Column:
    """The value that all rows of a group agree on; fails where they differ."""
    return F.when(F.min(value) == F.max(value), F.max(value)).when(
        F.max(value).isNotNull(), F.raise_error(F.lit("a ledger cell has two different values")).cast("double"))


def value_creation(ledger: DataFrame, fte_grid: DataFrame, params: ValueParams | None = None) -> DataFrame:
    """Per (scope, year) present in both inputs: HCVA, HCVA per FTE, HCROI, revenue per FTE.

    Amounts stay in the ledger's units (thousands of euros).
    """
    p = params or ValueParams()
    lines = pnl_long(ledger, p)
    cells = lines.groupBy("scope", "year", "line").agg(_one_value("value").alias("value"))
    wide = cells.groupBy("scope", "year").pivot(
        "line", ["revenue", "other_operating_costs", "personnel_costs"]
    ).agg(F.first("value"))
    fte = average_fte(fte_grid, p)
    _require_fte(fte, p.scopes)
    joined = wide.join(fte, ["scope", "year"], "inner")
    hcva = F.col("revenue") - F.col("other_operating_costs")
    return joined.select(
        "scope", "year", "revenue", "other_operating_costs", "personnel_costs", "avg_fte",
        hcva.alias("hcva"),
        nonzero_divide(hcva, "avg_fte").alias("hcva_per_fte"),
        nonzero_divide(hcva, "personnel_costs").alias("hcroi"),
        nonzero_divide("revenue", "avg_fte").alias("revenue_per_fte"),
    )


RATIOS = ("hcva_per_fte", "hcroi", "revenue_per_fte")


def value_trend(value: DataFrame) -> DataFrame:
    """First-to-last percent change of the three ratios per scope (2+ years), with a verdict."""
    per_scope = value.groupBy("scope").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        *[F.min_by(r, "year").alias(f"_{r}_first") for r in RATIOS],
        *[F.max_by(r, "year").alias(f"_{r}_last") for r in RATIOS],
    ).filter(F.col("_n") >= 2)
    up = (F.col("_hcroi_last") >= F.col("_hcroi_first")) & (F.col("_hcva_per_fte_last") >= F.col("_hcva_per_fte_first"))
    down = (F.col("_hcroi_last") < F.col("_hcroi_first")) & (F.col("_hcva_per_fte_last") < F.col("_hcva_per_fte_first"))
    verdict = F.when(up, F.lit("improved")).when(down, F.lit("weakening")).otherwise(F.lit("mixed"))
    return per_scope.select(
        "scope", "first_year", "last_year",
        *[pct_change(f"_{r}_first", f"_{r}_last").alias(f"{r}_change_pct") for r in RATIOS],
        verdict.alias("verdict"),
    )


def value_headline(value: DataFrame) -> DataFrame:
    """Latest ratios per scope, their change on the previous year, and years analysed."""
    w = Window.partitionBy("scope").orderBy("year")
    with_prev = value.select(
        "scope", "year", *RATIOS,
        *[F.lag(r).over(w).alias(f"_{r}_prev") for r in RATIOS],
        F.count(F.lit(1)).over(Window.partitionBy("scope")).alias("years_analyzed"),
        F.row_number().over(w.orderBy(F.col("year").desc())).alias("_rn"),
    )
    return with_prev.filter(F.col("_rn") == 1).select(
        "scope",
        F.col("year").alias("latest_year"),
        *RATIOS,
        *[pct_change(f"_{r}_prev", r).alias(f"{r}_yoy_pct") for r in RATIOS],
        F.col("years_analyzed").cast("long"),
    )

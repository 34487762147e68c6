"""Panel time-series operators over (employee, month) tables.

Both operators avoid the dense employee x month grid: they work on the rows
that exist, with windows partitioned by employee, so memory per task is bounded
by one employee's history and the work scales with the panel size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_index(c: str) -> Column:
    """Months since year 0, so consecutive calendar months differ by 1."""
    return F.year(c) * 12 + F.month(c) - 1


def observed_months(panel: DataFrame, period_col: str = "period") -> DataFrame:
    """Distinct panel months numbered 1..n ascending, with n on every row.

    The table is bounded by the calendar span of the panel (a few hundred rows
    at most whatever the workforce size), so it is safe to broadcast.
    """
    months = panel.select(period_col).distinct()
    ranked = months.withColumn("_r", F.row_number().over(Window.orderBy(period_col)))
    return ranked.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))))


def forward_absence_label(panel: DataFrame, horizon: int = 6, id_col: str = "employee_id",
                          period_col: str = "period", out_col: str = "left_next_6m",
                          calendar: DataFrame | None = None) -> DataFrame:
    """Add ``out_col``: 1 if the id is absent from the next ``horizon`` observed months, else 0.

    Observed months are the distinct periods of ``panel`` numbered 1..n, so a
    month missing for everyone is skipped.  When n >= horizon the last
    ``horizon`` months are censored (NULL).  ``panel`` must be unique on
    (id, period); all its columns are kept.  The label is a ``lead`` over each
    employee's own rows, so no id x month grid is built.  ``calendar`` are the
    panel's ``observed_months``, for callers that know them without its shuffle.
    """
    known = observed_months(panel, period_col) if calendar is None else calendar
    with_rank = panel.join(F.broadcast(known), period_col)
    # By month rather than by number, as the panel often lies in that order already.
    nxt = F.lead("_r").over(Window.partitionBy(id_col).orderBy(period_col))
    left = F.when(nxt.isNull() | ((nxt - F.col("_r")) > horizon), F.lit(1)).otherwise(F.lit(0))
    censored = (F.col("_n") >= horizon) & (F.col("_r") > F.col("_n") - horizon)
    return with_rank.withColumn(out_col, F.when(~censored, left).cast("int")).drop("_r", "_n")


def trailing_sums(panel: DataFrame, events: DataFrame, value_cols: Sequence[str], months: int = 12,
                  id_col: str = "employee_id", period_col: str = "period",
                  suffix: str = "_12m", calendar: DataFrame | None = None) -> DataFrame:
    """Add to each panel row the sums of event values over this and the previous
    ``months - 1`` calendar months (``<value><suffix>``; 0 when there is none).

    Events before the panel's first period are ignored; events in months when
    the employee has no panel row still count.  ``events`` holds (id, period,
    value columns), several rows per month allowed.  Panel rows and events are
    unioned and summed with a calendar range frame per employee, so events are
    never joined to panel months (which would lose off-panel months).  All
    panel columns are kept.  ``calendar`` as in ``forward_absence_label``.
    """
    bounds = (panel if calendar is None else calendar).agg(F.min(period_col).alias("_lo"), F.max(period_col).alias("_hi"))
    base = panel.withColumn("_panel", F.lit(True))
    for v in value_cols:
        base = base.withColumn(f"_ev_{v}", F.lit(0.0))
    ev = (
        events.select(id_col, period_col, *[F.col(v).cast("double").alias(f"_ev_{v}") for v in value_cols])
        .join(F.broadcast(bounds), (F.col(period_col) >= F.col("_lo")) & (F.col(period_col) <= F.col("_hi")),
              "left_semi")
        .withColumn("_panel", F.lit(False))
    )
    both = base.unionByName(ev, allowMissingColumns=True).withColumn("_m", month_index(period_col))
    w = Window.partitionBy(id_col).orderBy("_m").rangeBetween(-(months - 1), 0)
    for v in value_cols:
        both = both.withColumn(v + suffix, F.coalesce(F.sum(f"_ev_{v}").over(w), F.lit(0.0)))
    return both.filter("_panel").drop("_panel", "_m", *[f"_ev_{v}" for v in value_cols])

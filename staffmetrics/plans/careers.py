"""Each employee's history of entities and jobs, as spells with a beginning and an end.

Whether someone was away long enough to count as having left depends on which
months the panel has for anybody, which a late delivery can change for everyone.
So the history is made in two steps.  ``stretches`` needs an employee's own
months only and can be stored; ``spells`` joins stretches by the panel's months
as they are now, which is cheap, as an employee has few stretches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffmetrics.operators.labels import with_normalized
from staffmetrics.operators.panel import month_index

#: Panel months without an employee after which the next one is a return.
AWAY_MONTHS = 6


def stretches(panel: DataFrame, away_months: int = AWAY_MONTHS) -> DataFrame:
    """Months of one entity and job without a long gap: one row each, from a row per employee and month.

    ``change`` says what differs from the stretch before: transfer, job or
    nothing (null).  A missing entity or job is the last known one; what was
    still unknown doesn't differ.
    """
    own = Window.partitionBy("employee_id").orderBy("period")
    so_far = own.rowsBetween(Window.unboundedPreceding, 0)
    known = with_normalized(panel, "job", "_norm").select(
        "employee_id", "period", F.last("entity", ignorenulls=True).over(so_far).alias("entity"),
        F.last(F.when(F.col("_norm") != "", F.struct("job", "_norm")), ignorenulls=True).over(so_far).alias("_job"))
    before = lambda c: F.lag(c).over(own)
    change = F.when(before("entity") != F.col("entity"), "transfer").when(before("_job._norm") != F.col("_job._norm"), "job")
    # Fewer calendar months than this can't hold enough panel months.
    gap = month_index("period") - before(month_index("period")) > away_months
    marked = known.withColumn("change", change).withColumn("_new", F.coalesce(gap, F.lit(True)) | F.col("change").isNotNull())
    return marked.withColumn("_number", F.count_if("_new").over(so_far)).groupBy("employee_id", "_number").agg(
        F.min("period").alias("valid_from"), F.max("period").alias("valid_to"), F.max_by("entity", "period").alias("entity"),
        F.max_by("_job.job", "period").alias("job"), F.count(F.lit(1)).alias("months"), F.min_by("change", "period").alias("change"),
    ).drop("_number")


def spells(parts: DataFrame, months: DataFrame, away_months: int = AWAY_MONTHS) -> DataFrame:
    """The history: one row per employee and spell, with how it began and ended.

    ``months`` are the panel's ``observed_months``.  A spell began as 'first',
    'return', 'transfer' or 'job' and ended as 'left', 'change' or 'open'.
    """
    own = Window.partitionBy("employee_id").orderBy("valid_from")
    number = lambda at: F.broadcast(months.select(F.col("period").alias(at), F.col("_r").alias(f"_{at}"), F.col("_n").alias(f"_n_{at}")))
    rows = parts.join(number("valid_from"), "valid_from").join(number("valid_to"), "valid_to")
    last_seen = F.lag("_valid_to").over(own)
    began = F.when(last_seen.isNull(), "first").when(F.col("_valid_from") - last_seen > away_months, "return").otherwise(F.col("change"))
    joined = rows.withColumn("began", began).withColumn(
        "_number", F.count("began").over(own.rowsBetween(Window.unboundedPreceding, 0))).groupBy("employee_id", "_number").agg(
        F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"),
        F.max_by("entity", "valid_to").alias("entity"), F.max_by("job", "valid_to").alias("job"), F.sum("months").alias("months"),
        F.min_by("began", "valid_from").alias("began"), F.min("_valid_from").alias("_from"), F.max("_valid_to").alias("_to"),
        F.max("_n_valid_to").alias("_n"))
    following = F.lead("_from").over(own)
    away = F.coalesce(following - 1, F.col("_n")) - F.col("_to")
    ended = F.when(away >= away_months, "left").when(following.isNotNull(), "change").otherwise("open")
    return joined.select("employee_id", "valid_from", "valid_to", "entity", "job", "months", "began", ended.alias("ended"))

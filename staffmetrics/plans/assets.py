"""The workforce valued as an asset: discounted pay expected from today's employees.

Employees move between roles from year to year and leave.  The shares of these
moves, counted over all years, say where an employee of a role will be in each
later year; what a role is worth is the pay expected along the way.
"""

from __future__ import annotations

from math import ceil, log, log2

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffmetrics.functions.columns import nonzero_divide
from staffmetrics.sources.sinks import materialize

ROLE = ("country", "job_norm")
DISCOUNT_RATE = 0.05
#: Years are added up until the next ones weigh less than this.
LEAST_WEIGHT = 1e-12


def yearly_moves(roles_panel: DataFrame) -> DataFrame:
    """Employees per year, role and role of the next year (``to``, null for those in none), from one row per employee and year."""
    own = Window.partitionBy("employee_id").orderBy("year")
    stays_on = F.lead("year").over(own) == F.col("year") + 1
    return roles_panel.select("year", *ROLE, F.when(stays_on, F.lead(F.struct(*ROLE)).over(own)).alias("to")).groupBy(
        "year", *ROLE, "to").agg(F.count(F.lit(1)).alias("employees"))


def role_pay(comp: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Average pay of each role in its latest year that has one, and the median of these figures per country."""
    known = comp.where("average_total_compensation is not null")
    latest = known.groupBy(*ROLE).agg(F.max_by("average_total_compensation", "year").alias("_pay"))
    return latest, latest.groupBy("country").agg(F.median("_pay").alias("_median"))


def expected_sums(steps: DataFrame, rate: float) -> DataFrame:
    """Discounted sum of ``value`` over this and all later years: columns number and total.

    ``steps`` has a row per number (from 1) with its ``value`` and ``next``, an
    array of (number, share).  The values are kept as moves to a place 0 that
    nobody leaves, so squaring the table of moves doubles the years added up,
    and ten squarings are enough at 5%.  The squared table has up to a row per
    pair of roles: this is meant for job catalogues of some hundred roles,
    however many employees there are.
    """
    moves = steps.select("number", F.explode("next").alias("n")).select(
        F.col("number").alias("i"), F.col("n.number").alias("j"), (F.col("n.share") / (1 + rate)).alias("x"))
    ends = steps.select(F.col("number").alias("i"), F.lit(0).alias("j"), F.col("value").alias("x"))
    stays = steps.sparkSession.range(1).select(F.lit(0).alias("i"), F.lit(0).alias("j"), F.lit(1.0).alias("x"))
    power = materialize(moves.unionByName(ends).unionByName(stays))
    for _ in range(ceil(log2(-log(LEAST_WEIGHT) / log(1 + rate)))):
        after = power.select(F.col("i").alias("j"), F.col("j").alias("k"), F.col("x").alias("y"))
        power = materialize(power.join(after, "j").groupBy("i", F.col("k").alias("j")).agg(F.sum(F.col("x") * F.col("y")).alias("x")))
    return power.where("j = 0 and i > 0").select(F.col("i").alias("number"), F.col("x").alias("total"))


def human_asset_value(roles_panel: DataFrame, comp: DataFrame, rate: float = DISCOUNT_RATE) -> DataFrame:
    """Per role: employees of the last year, pay, shares that stay and leave, value per employee and in total.

    A role seen in the last year only is left as often as all roles together.
    Without a pay figure of its own a role gets its country's median, else 0.
    """
    if rate <= 0:
        raise ValueError("the discount rate must be above 0, as pay is added up without a time limit")
    # From here on, tables are as large as the job catalogue.
    counted = materialize(yearly_moves(roles_panel))
    last = counted.agg(F.max("year").alias("_last"))
    n = F.col("employees")
    rows = counted.join(F.broadcast(last)).withColumn("_before", F.col("year") < F.col("_last"))
    gone = F.coalesce(F.sum(F.when(F.col("_before") & F.col("to").isNull(), n)), F.lit(0))
    seen = F.sum(F.when(F.col("_before"), n))
    overall = rows.agg(F.coalesce(nonzero_divide(gone, seen), F.lit(1.0)).alias("_overall"))
    latest, medians = role_pay(comp)
    roles = rows.groupBy(*ROLE).agg(
        F.coalesce(F.sum(F.when(~F.col("_before"), n)), F.lit(0)).alias("employees"), seen.alias("_seen"),
        nonzero_divide(gone, seen).alias("_left"),
    ).join(F.broadcast(overall)).join(latest, list(ROLE), "left").join(medians, "country", "left").select(
        F.row_number().over(Window.orderBy(*ROLE)).alias("number"), *ROLE, "employees", "_seen",
        F.coalesce("_left", "_overall").alias("leave_share"), F.coalesce("_pay", "_median", F.lit(0.0)).alias("pay"))
    roles = materialize(roles)

    to = roles.select(F.struct(*ROLE).alias("to"), F.col("number").alias("_to"))
    moves = rows.where("_before and to is not null").groupBy(*ROLE, "to").agg(F.sum("employees").alias("_moved")).join(to, "to")
    shares = roles.join(moves.drop("to"), list(ROLE), "left").groupBy("number").agg(
        F.first("pay").alias("value"), F.first("_seen").alias("_seen"), F.first("leave_share").alias("_leave"),
        F.collect_list(F.when(F.col("_to").isNotNull(), F.struct(
            F.col("_to").alias("number"), (F.col("_moved") / F.col("_seen")).alias("share")))).alias("_next"))
    stays = F.array(F.struct(F.col("number"), (1 - F.col("_leave")).alias("share")))
    steps = materialize(shares.select("number", "value", F.when(F.col("_seen").isNull(), stays).otherwise(F.col("_next")).alias("next")))
    own = F.filter("next", lambda s: s["number"] == F.col("number"))
    return roles.join(steps.select("number", F.coalesce(F.get(own, F.lit(0))["share"], F.lit(0.0)).alias("stay_share")), "number").join(
        expected_sums(steps, rate), "number").select(
        *ROLE, "employees", "pay", "stay_share", "leave_share", F.col("total").alias("value_per_employee"),
        (F.col("employees") * F.col("total")).alias("total_value"))


def human_asset_total(values: DataFrame) -> DataFrame:
    """One row: employees and the value of the whole workforce."""
    return values.agg(F.coalesce(F.sum("employees"), F.lit(0)).alias("employees"),
                      F.coalesce(F.sum("total_value"), F.lit(0.0)).alias("total_value"))

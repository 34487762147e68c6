"""Decisions: costed retention actions and what-if value projections.

Recommendations join the model's latest-month probabilities to the risk rows
and the segment personas (all keyed by employee, co-partitioned joins), pick one
action per employee with a ``when`` chain, and cost it against the latest value
added per FTE (a one-row table, broadcast).  Projections apply a small table of
levers to any table of baselines with a broadcast cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffmetrics.operators.ordered import ranked
from staffmetrics.operators.ordered import latest_rows
from staffmetrics.params import DEFAULT_LEVERS, ActionParams, Lever

# Retention programmes: name, trigger and indicative annual cost per employee in euros.
ONBOARDING = ("Onboarding buddy program", "new joiner", 450.0)
RETENTION = ("Retention conversation + targeted comp review", "high attrition risk", 1500.0)
WELLBEING = ("Wellbeing check-in", "high absence", 350.0)
LEARNING_SPRINT = ("Learning sprint (5 days)", "low training exposure", 900.0)
CAREER_PATH = ("Career-path planning workshop", "long time in post", 600.0)

RECOMMENDATION_COLUMNS = (
    "employee_id", "persona", "entity", "country", "job", "attrition_probability", "risk_band",
    "recommended_program", "trigger", "indicative_cost_eur", "estimated_value_protected_eur", "indicative_roi_x",
)


def decision_baseline(value: DataFrame, absence_cost: DataFrame, latest_risk: DataFrame,
                      scope: str = "group", params: ActionParams | None = None) -> DataFrame:
    """One row: latest value added per FTE (in euros), FTE, absence drag and High-band share."""
    p = params or ActionParams()
    v = value.filter(F.col("scope") == scope).agg(
        (F.max_by("hcva_per_fte", "year") * F.lit(p.money_scale)).alias("hcva_per_fte"),
        F.max_by("avg_fte", "year").alias("avg_fte"),
    )
    drag = absence_cost.agg(F.max_by("absence_productivity_drag", "year").alias("absence_drag"))
    high = latest_risk.agg(
        F.avg(F.when(F.col("risk_band") == "High", F.lit(1.0)).otherwise(F.lit(0.0))).alias("high_risk_share")
    )
    return v.crossJoin(drag).crossJoin(high).select("hcva_per_fte", "avg_fte", "absence_drag", "high_risk_share")


def _action(field: int) -> F.Column:
    def pick(action: tuple[str, str, float]) -> F.Column:
        return F.lit(action[field])

    p = F.col("attrition_probability")
    return (
        F.when(F.col("new_joiner_risk") >= 0.6, pick(ONBOARDING))
        .when((p >= 0.6) | (F.col("risk_band") == "High"), pick(RETENTION))
        .when(F.col("high_absence_risk") >= 0.5, pick(WELLBEING))
        .when(F.col("low_training_risk") >= 0.5, pick(LEARNING_SPRINT))
        .when(F.col("long_time_in_post_risk") >= 0.5, pick(CAREER_PATH))
        .otherwise(pick(LEARNING_SPRINT))
    )


def recommendations(predictions: DataFrame, risk: DataFrame, baseline: DataFrame,
                    members: DataFrame | None = None, params: ActionParams | None = None) -> DataFrame:
    """One action per employee of the latest predicted month, highest probability first."""
    p = params or ActionParams()
    live = latest_rows(predictions.select("employee_id", "period", "attrition_probability"), "period")
    rows = live.join(
        risk.select("employee_id", "period", "entity", "country", "job", "risk_band", "new_joiner_risk",
                    "high_absence_risk", "low_training_risk", "long_time_in_post_risk"),
        ["employee_id", "period"], "left",
    )
    if members is not None:
        rows = rows.join(members.select("employee_id", "persona"), "employee_id", "left")
    else:
        rows = rows.withColumn("persona", F.lit(p.default_persona))
    value = F.col("hcva_per_fte") * F.col("attrition_probability") * F.lit(p.value_share)
    cost = F.col("indicative_cost_eur")
    out = (
        rows.crossJoin(F.broadcast(baseline.select("hcva_per_fte")))
        .withColumns({
            "recommended_program": _action(0),
            "trigger": _action(1),
            "indicative_cost_eur": _action(2).cast("double"),
        })
        .withColumns({
            "estimated_value_protected_eur": F.bround(value, 0),
            "indicative_roi_x": F.when(cost > 0, F.bround(value / cost, 2)),
        })
    )
    return out.select(*RECOMMENDATION_COLUMNS).orderBy(
        F.col("attrition_probability").desc_nulls_last(), F.col("employee_id").asc()
    )


def program_summary(recs: DataFrame, total_label: str = "Total") -> DataFrame:
    """Per programme and in total: employees, mean probability, cost and (rounded) value."""
    agg = recs.rollup("recommended_program").agg(
        F.count("employee_id").alias("employees"),
        F.avg("attrition_probability").alias("avg_attrition_probability"),
        F.sum("indicative_cost_eur").alias("total_indicative_cost_eur"),
        F.sum("estimated_value_protected_eur").alias("total_value_protected_eur"),
        F.grouping("recommended_program").alias("_total"),
    )
    return agg.select(
        F.when(F.col("_total") == 1, F.lit(total_label)).otherwise(F.col("recommended_program"))
        .alias("recommended_program"),
        "employees", "avg_attrition_probability", "total_indicative_cost_eur", "total_value_protected_eur",
        "_total",
    ).orderBy("_total", F.col("total_value_protected_eur").desc_nulls_last()).drop("_total")


def lever_table(spark: SparkSession, levers: Sequence[Lever] = DEFAULT_LEVERS) -> DataFrame:
    return spark.createDataFrame(
        [(lv.scenario, lv.absence_cut, lv.retained_share, lv.uplift, lv.assumption) for lv in levers],
        "scenario string, absence_cut double, retained_share double, uplift double, assumption string",
    )


def scenario_projection(baselines: DataFrame, levers: DataFrame) -> DataFrame:
    """Each baseline row under each lever: value per FTE after, change per FTE and in total.

    ``baselines`` needs hcva_per_fte, avg_fte, absence_drag and high_risk_share
    and may carry any grain (one group row, or entity x year).
    """
    drag = F.col("absence_drag")
    cut = F.col("absence_cut")
    # greatest() skips NULL, so an unknown drag has to be passed on as NULL by hand.
    cut_drag = (F.lit(1.0) - F.greatest(F.lit(0.0), drag - cut)) / F.greatest(F.lit(1.0) - drag, F.lit(1e-9))
    factor_a = F.when(cut.isNull(), F.lit(1.0)).when(drag.isNotNull(), cut_drag)
    factor_b = F.when(
        F.col("retained_share").isNotNull() & F.col("uplift").isNotNull(),
        F.lit(1.0) + F.col("high_risk_share") * F.col("retained_share") * F.col("uplift"),
    ).otherwise(F.lit(1.0))
    base = F.col("hcva_per_fte")
    projected = baselines.crossJoin(F.broadcast(levers)).withColumn("_after", base * factor_a * factor_b)
    extra = [c for c in baselines.columns if c not in ("hcva_per_fte", "avg_fte", "absence_drag", "high_risk_share")]
    return projected.select(
        *extra, "scenario",
        base.alias("hcva_per_fte_baseline"),
        F.col("_after").alias("hcva_per_fte_after"),
        (F.col("_after") - base).alias("delta_eur_per_fte"),
        ((F.col("_after") - base) * F.col("avg_fte")).alias("delta_total_eur"),
        "assumption",
    )


def entity_baselines(entity_drag: DataFrame, risk: DataFrame, params: ActionParams | None = None) -> DataFrame:
    """Projection baselines per year and entity.

    high_risk_share is taken in the last scored month of the year and is NULL for
    an entity without employees in it.
    """
    p = params or ActionParams()
    last = risk.groupBy(F.year("period")).agg(F.max("period").alias("period")).select("period")
    high = F.avg(F.when(F.col("risk_band") == "High", F.lit(1.0)).otherwise(F.lit(0.0)))
    shares = risk.join(F.broadcast(last), "period").groupBy(
        F.year("period").alias("_year"), F.col("entity").alias("_entity")).agg(high.alias("high_risk_share"))
    same = (F.col("year") == F.col("_year")) & F.col("entity").eqNullSafe(F.col("_entity"))
    return entity_drag.join(shares, same, "left").select(
        "year", "entity", F.col("avg_active_employees").alias("avg_fte"), F.col("absence_drag_proxy").alias("absence_drag"),
        "high_risk_share", (F.col("hcva_per_fte") * F.lit(p.money_scale)).alias("hcva_per_fte"))


def entity_scenario_projection(baselines: DataFrame, levers: DataFrame) -> DataFrame:
    """Every lever applied to every entity and year, with the figures it started from."""
    shown = ("avg_fte", "absence_drag", "high_risk_share")
    carried = baselines.withColumns({f"_{c}": F.col(c) for c in shown})
    return scenario_projection(carried, levers).select(
        "year", "entity", "scenario", *(F.col(f"_{c}").alias(c) for c in shown), "hcva_per_fte_baseline",
        "hcva_per_fte_after", "delta_eur_per_fte", "delta_total_eur", "assumption")


def leaver_ranking(predictions: DataFrame, risk: DataFrame) -> DataFrame:
    """All scored employee-months, most probable leavers first, with their attributes."""
    about = risk.select("employee_id", "period", "country", "entity", "job", "risk_band", "left_next_6m")
    order = (F.col("attrition_probability").desc(), F.col("employee_id").asc(), F.col("period").asc())
    return ranked(predictions.join(about, ["employee_id", "period"]), *order).select(
        "rank", "employee_id", "period", "country", "entity", "job", "risk_band", "left_next_6m",
        "attrition_probability").orderBy("rank")

"""Published result tables, one function per table.

Each function takes a SparkSession and the folder holding the source tables
(``<base_dir>/<table>.parquet``) and returns the result as a DataFrame with
its published columns.  Functions build what they need through a
``Workspace``; pass one ``ws`` to several calls to share intermediates, as
``staffmetrics.plans.jobs`` does when it writes every family's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffmetrics.ml import attrition as ml
from staffmetrics.ml import segments as sg
from staffmetrics.plans import absence as ab
from staffmetrics.plans import assets as hv
from staffmetrics.plans import audits as au
from staffmetrics.plans import decisions as de
from staffmetrics.plans import erasure as er
from staffmetrics.plans import flows as fl
from staffmetrics.plans import learning as le
from staffmetrics.plans import people as pe
from staffmetrics.plans import risk as rk
from staffmetrics.plans import roles as ro
from staffmetrics.plans import value as va
from staffmetrics.plans.headlines import kpi_snapshot as _kpi_snapshot
from staffmetrics.plans.workspace import Workspace
from staffmetrics.sources import canonical as cn
from staffmetrics.sources.dealt import deal
from staffmetrics.sources.sinks import materialize
from staffmetrics.operators.stats import value_shares

def _ws(spark: SparkSession, base_dir: str, ws: Workspace | None) -> Workspace:
    return ws if ws is not None else Workspace(spark, base_dir)


# ------------------------------------------------------------- canonical inputs


def canonical_staff_months(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).staff


def canonical_absence(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).absence


def canonical_training(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).training


def canonical_appraisals(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).appraisals


def staff_months_quarantine(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Staff extract lines without a usable employee id or month, with the reason."""
    return cn.staff_months_quarantine(_ws(spark, base_dir, ws).raw.staff_months)


def absence_quarantine(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Absence lines without a usable employee id or date, with the reason."""
    return cn.absence_quarantine(_ws(spark, base_dir, ws).raw.absence_lines)


def training_quarantine(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Training records without a usable employee id or date, with the reason."""
    return cn.training_quarantine(_ws(spark, base_dir, ws).raw.training_records)


# ------------------------------------------------------------------ value


def value_creation(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).value.select(*va.VALUE_COLUMNS)


def value_trend(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return va.value_trend(_ws(spark, base_dir, ws).value)


def value_headline(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return va.value_headline(_ws(spark, base_dir, ws).value)


# ------------------------------------------------------------------ absence


def absence_standardized(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).absence_standardized


def panel_dimension(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).dimension


def absence_fact(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).absence_fact


def monthly_drag(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).monthly_drag


def finance_reference(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).finance


def absence_cost(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).absence_cost


def entity_year_drag(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).entity_year_drag


def reason_group_year_drag(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).reason_group_year_drag


def reason_detail_year_drag(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).reason_detail_year_drag


def latest_entity_drag(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).latest_entity_drag


def latest_reason_group_drag(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).latest_reason_group_drag


def latest_reason_detail_drag(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).latest_reason_detail_drag


def top_absence_loads(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    ws = _ws(spark, base_dir, ws)
    return ab.top_absence_loads(ws.absence_fact, ws.absence_params)


def absence_summary(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    ws = _ws(spark, base_dir, ws).sharing("absence_fact", "absence_cost")
    return ab.absence_summary(ws.absence_cost, ws.latest_entity_drag, ws.latest_reason_group_drag)


def absence_headline(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return ab.absence_headline(_ws(spark, base_dir, ws).absence_cost)


def absence_reason_shares(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return value_shares(_ws(spark, base_dir, ws).absence, "reason_group", "lines")


# ------------------------------------------------------------------ risk


def employee_month(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).employee_month.select(*rk.EMPLOYEE_MONTH_COLUMNS)


def leave_label(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    ws = _ws(spark, base_dir, ws)
    return rk.leave_label(ws.employee_month, ws.risk_params)


def absence_monthly(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).absence_monthly


def training_monthly(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).training_monthly


def performance_yearly(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).performance_yearly


def risk_features(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).risk_features.select(*rk.RISK_FEATURE_COLUMNS)


def attrition_risk(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).attrition_risk


def risk_quantile_stats(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    ws = _ws(spark, base_dir, ws)
    return rk.risk_quantile_stats(ws.attrition_risk, ws.risk_params, ws.score_sketches)


def risk_quantiles_approx(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return rk.risk_quantiles_approx(_ws(spark, base_dir, ws).score_sketches)


def latest_risk_table(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return rk.latest_risk_table(_ws(spark, base_dir, ws).attrition_risk)


def entity_risk(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).entity_risk


def job_risk(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).job_risk


def segment_risk_rollup(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return rk.group_risk(_ws(spark, base_dir, ws).latest_risk, ["country", "entity", "job"])


def risk_trend(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).risk_trend


def risk_summary(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    ws = _ws(spark, base_dir, ws)
    return rk.risk_summary(ws.latest_risk, ws.risk_trend, ws.entity_risk, ws.job_risk)


def risk_band_distribution(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return rk.risk_band_distribution(_ws(spark, base_dir, ws).latest_risk)


def risk_histogram(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return rk.risk_histogram(_ws(spark, base_dir, ws).latest_risk)


def risk_headline(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    ws = _ws(spark, base_dir, ws)
    return rk.risk_headline(ws.latest_risk, ws.risk_trend)


# ------------------------------------------------------------------ learning


def employee_year(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).employee_year


def training_yearly(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).training_yearly


def quick_review_yearly(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).quick_review_yearly


def cold_review_yearly(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).cold_review_yearly


def learning_performance(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).learning


def latest_learning(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return le.latest_learning(_ws(spark, base_dir, ws).sharing("learning").learning)


def learning_yearly_summary(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).learning_yearly_summary


def trained_vs_non_trained(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).trained_vs_non_trained


def entity_learning(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).entity_learning


def training_performance_pairs(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return le.training_performance_pairs(_ws(spark, base_dir, ws).learning)


def training_impact_pairs(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return le.training_impact_pairs(_ws(spark, base_dir, ws).learning)


def learning_summary(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    ws = _ws(spark, base_dir, ws).sharing("learning")
    return le.learning_summary(
        ws.learning_yearly_summary, ws.trained_vs_non_trained, le.training_performance_pairs(ws.learning),
        le.training_impact_pairs(ws.learning), ws.entity_learning,
    )


def learning_headline(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return le.learning_headline(_ws(spark, base_dir, ws).learning_yearly_summary)


# ------------------------------------------------------------------ role cost


def compensation_long(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).compensation_long


def employee_year_roles(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).employee_year_roles.drop("row_id")


def role_performance(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).role_performance


def role_cost(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).role_cost


def latest_role_cost(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).latest_role_cost


def country_year_summary(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).country_year_summary


def quadrant_summary(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return ro.quadrant_summary(_ws(spark, base_dir, ws).latest_role_cost)


def join_coverage(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    ws = _ws(spark, base_dir, ws)
    return ro.join_coverage(ws.employee_year_roles, ws.compensation_long)


def efficiency_risk_roles(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return ro.efficiency_risk_roles(_ws(spark, base_dir, ws).latest_role_cost)


def strategic_high_value_roles(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return ro.strategic_high_value_roles(_ws(spark, base_dir, ws).latest_role_cost)


def retention_risk_roles(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return ro.retention_risk_roles(_ws(spark, base_dir, ws).latest_role_cost)


def country_trend_matrix(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return ro.country_trend_matrix(_ws(spark, base_dir, ws).country_year_summary)


def cost_performance_pairs(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return ro.cost_performance_pairs(_ws(spark, base_dir, ws).latest_role_cost)


def role_cost_summary(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return ro.role_cost_summary(_ws(spark, base_dir, ws).role_cost)


def role_cost_headline(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return ro.role_cost_headline(_ws(spark, base_dir, ws).role_cost)


# ------------------------------------------------------------------ cross-family


def kpi_snapshot(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _kpi_snapshot(_ws(spark, base_dir, ws))


# ------------------------------------------------------------------ predictive layer


def attrition_dataset(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).attrition_dataset


def stratified_split(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).split.select("employee_id", "period", "left_next_6m", "split")


def attrition_model(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    ws = _ws(spark, base_dir, ws)
    return ws.attrition_model.metrics(ws.model_params)


def feature_importance(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).attrition_model.feature_importance()


def attrition_predictions(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).attrition_predictions


def _test_rows_with_risk_score(ws: Workspace) -> DataFrame:
    """Holdout rows of the split with the rule-based risk score."""
    test = ws.split.filter(F.col("split") == "test").select("employee_id", "period", "left_next_6m")
    return test.join(ws.attrition_risk.select("employee_id", "period", "risk_score"), ["employee_id", "period"])


def roc_auc(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return ml.roc_auc(_test_rows_with_risk_score(_ws(spark, base_dir, ws)), "risk_score")


def top_decile_capture(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    ws = _ws(spark, base_dir, ws)
    return ml.top_decile_capture(_test_rows_with_risk_score(ws), "risk_score", top_fraction=ws.model_params.top_fraction)


def standardize_features(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    ws = _ws(spark, base_dir, ws)
    return sg.standardize(sg.imputed_latest(ws.attrition_risk, ws.segment_params), ws.segment_params)


def workforce_segments(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).segmentation.segments


def segment_profile(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).segment_profile


def personas(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).personas


def segment_members(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).segment_members


def decision_baseline(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).decision_baseline


def recommendations(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return _ws(spark, base_dir, ws).recommendations


def program_summary(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return de.program_summary(_ws(spark, base_dir, ws).recommendations)


def scenario_projection(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    ws = _ws(spark, base_dir, ws)
    return de.scenario_projection(ws.decision_baseline, de.lever_table(spark))


def entity_scenario_projection(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    ws = _ws(spark, base_dir, ws)
    baselines = de.entity_baselines(ws.entity_year_drag, ws.attrition_risk, ws.action_params)
    return de.entity_scenario_projection(baselines, de.lever_table(spark))


def leaver_ranking(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    ws = _ws(spark, base_dir, ws)
    return de.leaver_ranking(ws.attrition_predictions, ws.attrition_risk)


def recent_risk_trend(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return rk.recent_risk_trend(_ws(spark, base_dir, ws).risk_trend)


def employee_holdout(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    ws = _ws(spark, base_dir, ws)
    return ml.employee_holdout(ws.attrition_dataset, ws.model_params)


def workforce_flows(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return fl.workforce_flows(materialize(_ws(spark, base_dir, ws).dimension))


# ------------------------------------------------------------------ people, audits and data protection


def _labelled_panel(ws: Workspace) -> tuple[DataFrame, DataFrame]:
    """The employee-month panel, written once by employee, and its leave labels."""
    panel = deal(ws.employee_month, "employee_id")
    return panel, rk.leave_label(panel, ws.risk_params, ws.calendar)


def workforce_disclosure(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    ws = _ws(spark, base_dir, ws)
    return pe.workforce_disclosure(*_labelled_panel(ws), ws.training_monthly)


def retention_curves(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return pe.retention_curves(*_labelled_panel(_ws(spark, base_dir, ws)))


def training_uplift(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    ws = _ws(spark, base_dir, ws)
    return pe.training_uplift(ws.learning, ws.performance_yearly)


def risk_bias_audit(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return au.risk_bias_audit(_ws(spark, base_dir, ws).attrition_risk)


def feature_drift(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    ws = _ws(spark, base_dir, ws)
    return au.feature_drift(ws.attrition_dataset, ws.model_params.features)


def erasure_schedule(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    ws = _ws(spark, base_dir, ws)
    return er.erasure_schedule(ws.raw, materialize(er.erase_months(_labelled_panel(ws)[1])))


def human_asset_value(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Discounted pay expected from today's employees, per role; ``human_asset_total`` adds it up."""
    return _ws(spark, base_dir, ws).asset_value


def human_asset_total(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    return hv.human_asset_total(_ws(spark, base_dir, ws).asset_value)

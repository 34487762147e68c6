"""Whole jobs: every KPI family's result tables, and the predictive job.

``run_all_kpis`` publishes each table at ``<out_dir>/<family>/<table>``, and builds
later tables on the written ones, so every input is cleaned once and every shared
table computed once.  Inputs that are looked at employee by employee are also
dealt by employee, once for all families.  ``decision_prototype`` fits the
attrition model, segments the latest month, recommends actions and projects
the scenarios, writing each output the same way when given a folder.
"""

from __future__ import annotations

import copy
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffmetrics import reports as rp
from staffmetrics.plans import decisions as de
from staffmetrics.plans.absence import absence_cells
from staffmetrics.plans.workspace import Workspace
from staffmetrics.sources.dealt import deal
from staffmetrics.sources.published import publish
from staffmetrics.sources.sinks import checkpoint_dir, materialize

# Published tables of each family, in the order they are written.
FAMILY_TABLES: dict[str, tuple[str, ...]] = {
    "canonical": (
        "canonical_staff_months", "staff_months_quarantine", "canonical_absence", "absence_quarantine",
        "canonical_training", "training_quarantine", "canonical_appraisals",
    ),
    "value_creation": ("value_creation", "value_trend", "value_headline"),
    "attrition_risk": (
        "attrition_risk", "latest_risk_table", "entity_risk", "job_risk", "segment_risk_rollup", "risk_trend",
        "risk_summary", "risk_band_distribution", "risk_histogram", "risk_headline", "risk_quantile_stats",
    ),
    "learning": (
        "learning_performance", "latest_learning", "learning_yearly_summary", "trained_vs_non_trained",
        "entity_learning", "training_performance_pairs", "training_impact_pairs", "learning_summary",
        "learning_headline",
    ),
    "absence": (
        "absence_fact", "monthly_drag", "finance_reference", "absence_cost", "entity_year_drag",
        "reason_group_year_drag", "reason_detail_year_drag", "latest_entity_drag", "latest_reason_group_drag",
        "latest_reason_detail_drag", "top_absence_loads", "absence_summary", "absence_headline",
        "absence_reason_shares",
    ),
    "role_cost": (
        "compensation_long", "role_cost", "latest_role_cost", "country_year_summary", "quadrant_summary",
        "join_coverage", "efficiency_risk_roles", "strategic_high_value_roles", "retention_risk_roles",
        "country_trend_matrix", "cost_performance_pairs", "role_cost_summary", "role_cost_headline",
    ),
}

# Folder partitioning of the large published tables: readers filter on these
# columns, so a scan of one month or year lists and reads only its folders.
PARTITION_COLUMNS: dict[str, tuple[str, ...]] = {
    "canonical_staff_months": ("period",),
    "canonical_absence": ("year",),
    "canonical_training": ("event_year",),
    "value_creation": ("year",),
    "attrition_risk": ("period",),
    "learning_performance": ("year",),
    "absence_fact": ("year",),
    "role_cost": ("country", "year"),
}

# Published tables that others are made of, with their names in the workspace.
SHARED_TABLES: dict[str, str] = {
    "value_creation": "value",
    "attrition_risk": "attrition_risk",
    "risk_trend": "risk_trend",
    "learning_performance": "learning",
    "learning_yearly_summary": "learning_yearly_summary",
    "absence_fact": "absence_fact",
    "monthly_drag": "monthly_drag",
    "absence_cost": "absence_cost",
    "entity_year_drag": "entity_year_drag",
    "reason_group_year_drag": "reason_group_year_drag",
    "reason_detail_year_drag": "reason_detail_year_drag",
    "compensation_long": "compensation_long",
    "role_cost": "role_cost",
    "country_year_summary": "country_year_summary",
}

# Published inputs that most tables go through employee by employee, with their names in the workspace.
DEALT_TABLES: dict[str, str] = {
    "canonical_staff_months": "staff",
    "canonical_absence": "absence",
    "canonical_training": "training",
    "canonical_appraisals": "appraisals",
}

# Published tables whose latest partition alone feeds further tables, with the name of that part in the workspace.
LATEST_PARTS: dict[str, str] = {"attrition_risk": "latest_risk", "learning_performance": "latest_learning"}

DECISION_TABLES = (
    "attrition_model", "feature_importance", "attrition_predictions", "workforce_segments", "segment_profile",
    "personas", "segment_members", "decision_baseline", "recommendations", "program_summary",
    "scenario_projection",
)


def default_output_dir(spark: SparkSession, name: str) -> str:
    folder = checkpoint_dir(spark)
    if not folder:
        raise ValueError("give an output folder: the session names no spark.checkpoint.dir")
    return f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _write_all(spark: SparkSession, ws: Workspace, out_dir: str,
               groups: dict[str, tuple[str, ...]]) -> DataFrame:
    written = []
    for family, tables in groups.items():
        for table in tables:
            path = f"{out_dir.rstrip('/')}/{family}/{table}"
            version = publish(getattr(rp, table)(spark, ws.base_dir, ws), path, PARTITION_COLUMNS.get(table, ()))
            stored = version.table(spark)
            if table in SHARED_TABLES:
                ws.use_written(SHARED_TABLES[table], stored)
            if table in DEALT_TABLES:
                ws.use_written(DEALT_TABLES[table], deal(stored, "employee_id"))
            if table == "absence_fact":
                ws.use_written("absence_totals", materialize(absence_cells(stored)))
            if table in LATEST_PARTS:
                ws.use_written(LATEST_PARTS[table], version.latest_rows(spark))
            # Row counts come from the written files' footers, not from recomputation.
            written.append((family, table, stored.count(), version.folder))
    return spark.createDataFrame(written, "family string, table string, rows long, path string")


def run_all_kpis(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                 ws: Workspace | None = None) -> DataFrame:
    """Publish every family's result tables; returns (family, table, rows, path).

    ``path`` is the folder of the version just written, as plain Parquet.  A job
    that stops leaves the earlier versions of all tables that it didn't reach.
    """
    # A copy: the caller's workspace must not come to read files that a later run replaces.
    ws = copy.copy(ws) if ws else Workspace(spark, base_dir)
    return _write_all(spark, ws, out_dir or default_output_dir(spark, "kpi-run"), FAMILY_TABLES)


def decision_prototype(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       ws: Workspace | None = None) -> DataFrame:
    """Fit, segment, recommend and project; returns the run's key figures as (metric, value).

    With ``out_dir`` every output table is also written there.
    """
    ws = ws or Workspace(spark, base_dir)
    if out_dir:
        _write_all(spark, ws, out_dir, {"decisions": DECISION_TABLES})
    metrics = ws.attrition_model.metrics(ws.model_params)
    segments = ws.segment_profile.agg(F.count(F.lit(1)).cast("double").alias("segments"))
    recs = ws.recommendations.agg(
        F.count(F.lit(1)).cast("double").alias("employees_recommended"),
        F.sum("indicative_cost_eur").alias("total_indicative_cost_eur"),
        F.sum("estimated_value_protected_eur").alias("total_value_protected_eur"),
    )
    scen = de.scenario_projection(ws.decision_baseline, de.lever_table(spark)).agg(
        F.max("delta_total_eur").alias("best_scenario_delta_total_eur")
    )
    row = metrics.crossJoin(segments).crossJoin(recs).crossJoin(scen)
    cols = [c for c in row.columns]
    return row.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], cols, "metric", "value"
    )

"""Invariants of the family jobs over the small test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from staffmetrics import reports
from staffmetrics.plans.risk import COMPONENTS
from staffmetrics.plans.workspace import Workspace


@pytest.fixture(scope="module")
def ws(spark, data_root):
    return Workspace(spark, os.path.join(data_root, "sf0.001"))


def test_scores_are_bounded_and_every_month_scored(ws):
    risk = ws.attrition_risk
    assert risk.count() == ws.employee_month.count()
    bounds = risk.agg(*[F.min(c).alias(f"lo_{c}") for c in (*COMPONENTS, "risk_score")],
                      *[F.max(c).alias(f"hi_{c}") for c in (*COMPONENTS, "risk_score")]).first()
    for c in (*COMPONENTS, "risk_score"):
        assert 0.0 <= bounds[f"lo_{c}"] <= bounds[f"hi_{c}"] <= 1.0
    assert risk.filter(F.col("risk_band").isNull()).count() == 0


def test_absence_days_are_conserved(ws):
    standardized = ws.absence_standardized.agg(F.sum("absence_days")).first()[0]
    fact = ws.absence_fact.agg(F.sum("total_absence_days")).first()[0]
    by_reason = ws.reason_group_year_drag.agg(F.sum("total_absence_days")).first()[0]
    assert fact == pytest.approx(standardized)
    assert by_reason == pytest.approx(fact)


def test_learning_keeps_the_population(ws):
    assert ws.learning.count() == ws.employee_year.count()
    idx = ws.learning.agg(F.min("learning_to_performance_index"), F.max("learning_to_performance_index")).first()
    assert 0.0 <= idx[0] <= idx[1] <= 1.0


def test_risk_bands_cover_latest_month(ws):
    bands = {r["risk_band"]: r for r in reports.risk_band_distribution(ws.spark, ws.base_dir, ws).collect()}
    assert set(bands) == {"Low", "Medium", "High"}
    assert sum(r["share"] for r in bands.values()) == pytest.approx(1.0)
    assert sum(r["employees"] for r in bands.values()) == ws.latest_risk.count()


def test_kpi_snapshot_has_seven_metrics(ws):
    rows = reports.kpi_snapshot(ws.spark, ws.base_dir, ws).collect()
    assert len(rows) == 7 and len({r["metric"] for r in rows}) == 7


def test_model_beats_chance_and_importances_sum_to_one(spark, data_root):
    ws = Workspace(spark, os.path.join(data_root, "sf0.01"))
    metrics = ws.attrition_model.metrics(ws.model_params).first()
    assert metrics["test_auc"] > 0.5
    assert metrics["train_rows"] + metrics["test_rows"] == ws.attrition_dataset.filter("labelled").count()
    imp = ws.attrition_model.feature_importance().collect()
    assert len(imp) == 11 and sum(r["importance"] for r in imp) == pytest.approx(1.0)
    assert [r["importance"] for r in imp] == sorted((r["importance"] for r in imp), reverse=True)
    preds = ws.attrition_predictions
    assert preds.count() == ws.attrition_dataset.count()
    assert preds.filter((F.col("attrition_probability") < 0) | (F.col("attrition_probability") > 1)).count() == 0

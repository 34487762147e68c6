"""Summary tables over a few made-up rows, with every expected value worked out by hand."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from staffmetrics import reports
from staffmetrics.ml import attrition, segments
from staffmetrics.params import AbsenceParams, ModelParams, SegmentParams
from staffmetrics.plans import absence, decisions, jobs, learning, risk, roles
from staffmetrics.plans.workspace import Workspace


def test_risk_summary_and_trend(spark):
    scored = spark.sql("""select * from values
        ('1', date'2024-01-01', 'A', 'x', 0.2D, 'Low', 1), ('2', date'2024-01-01', 'B', 'y', 0.4D, 'High', 0),
        ('1', date'2024-02-01', 'A', 'x', 0.6D, 'High', null), ('2', date'2024-02-01', 'B', 'y', 0.3D, 'Low', null),
        ('3', date'2024-02-01', 'B', 'x', 0.9D, 'High', null)
        as t(employee_id, period, entity, job, risk_score, risk_band, left_next_6m)""")
    trend = {r["period"].month: r for r in risk.risk_trend(scored).collect()}
    assert (trend[1]["employees"], trend[2]["employees"]) == (2, 3)
    assert trend[1]["observed_leave_rate"] == 0.5 and trend[2]["observed_leave_rate"] is None
    latest = scored.where("period = date'2024-02-01'")
    by_entity, by_job = risk.group_risk(latest, ["entity"]), risk.group_risk(latest, ["job"])
    row = risk.risk_summary(latest, risk.risk_trend(scored), by_entity, by_job).first()
    # A and B both average 0.6, so the entity with more employees leads; job x averages 0.75.
    assert (row["top_entity"], row["top_job"]) == ("B", "x")
    assert row["avg_risk_score"] == pytest.approx(0.6) and row["high_risk_share"] == pytest.approx(2 / 3)
    assert row["score_change"] == pytest.approx(0.3)


def test_absence_summary_and_top_loads(spark):
    cost = spark.sql("""select * from values (2022, 10.0D, 1.0D, 0.01D, 5.0D), (2024, 16.0D, 1.5D, 0.02D, 9.0D)
        as t(year, total_absence_days, lost_fte, absence_productivity_drag, estimated_value_lost)""")
    drag = spark.sql("select * from values ('A', 4.0D, 3.0D), ('B', 4.0D, 7.0D), ('C', null, 99.0D) as t(k, estimated_value_lost, total_absence_days)")
    row = absence.absence_summary(cost, drag.withColumnRenamed("k", "entity"), drag.withColumnRenamed("k", "reason_group")).first()
    assert (row["year"], row["days_change"], row["lost_fte_change"], row["top_entity"], row["top_reason_group"]) == (2024, 6.0, 0.5, "B", "B")
    keys = {k: "same" for k in absence.FACT_KEYS}
    fact = spark.createDataFrame([keys | {absence.FACT_KEYS[0]: str(n), "total_absence_days": float(d)} for n, d in enumerate((1, 5, 5, 2))])
    top = absence.top_absence_loads(fact, AbsenceParams(top_loads=3)).collect()
    assert [r[absence.FACT_KEYS[0]] for r in top] == ["1", "2", "3"]


def test_learning_summary(spark):
    yearly = spark.sql("select * from values (2023, 0.3D, 0.5D), (2024, 0.4D, 0.6D) as t(year, avg_learning_index, trained_share)")
    cohorts = spark.sql("select * from values (2023, 0.25D), (2024, null) as t(year, performance_gap_trained_minus_non_trained)")
    perf = spark.sql("select * from values (1.0D, 2.0D), (2.0D, 4.0D), (3.0D, 6.0D) as t(training_hours, performance_score)")
    impact = spark.sql("select * from values (1.0D, 2.0D), (2.0D, 2.0D) as t(training_hours, cold_impact_score)")
    entities = spark.sql("select * from values ('A', 0.5D, 3), ('B', 0.5D, 4), ('C', 0.1D, 9) as t(entity, avg_learning_index, employees)")
    row = learning.learning_summary(yearly, cohorts, perf, impact, entities).first()
    assert (row["latest_year"], row["avg_learning_index"], row["trained_share"]) == (2024, 0.4, 0.6)
    assert (row["performance_gap"], row["gap_year"], row["top_entity"]) == (0.25, 2023, "B")
    assert row["corr_hours_performance"] == pytest.approx(1) and row["corr_hours_cold_impact"] is None


def test_role_pairs_keep_roles_with_both_measures(spark):
    latest = spark.sql("""select 'France' as country, job as job_norm, job, i as role_compensation_index,
        p as normalized_average_role_performance, 1 as employees_panel, 'q' as quadrant
        from values ('a', 1.0D, 1.0D), ('b', null, 1.0D), ('c', 1.0D, null) as t(job, i, p)""")
    assert [r["job"] for r in roles.cost_performance_pairs(latest).collect()] == ["a"]


def test_standardized_features(spark):
    features = SegmentParams().features
    rows = [{"employee_id": str(n)} | {f: 5.0 if k else x for k, f in enumerate(features)} for n, x in enumerate((1.0, 3.0))]
    got = {r["employee_id"]: r for r in segments.standardize(spark.createDataFrame(rows)).collect()}
    assert [got[n][f"z_{features[0]}"] for n in "01"] == [-1.0, 1.0]
    assert got["0"][f"z_{features[1]}"] == 0.0


def test_decision_baseline(spark):
    value = spark.sql("select * from values ('group', 2023, 1.0D, 9.0D), ('group', 2024, 2.0D, 8.0D), ('europe', 2025, 7.0D, 7.0D) "
                      "as t(scope, year, hcva_per_fte, avg_fte)")
    cost = spark.sql("select * from values (2023, 0.5D), (2024, 0.1D) as t(year, absence_productivity_drag)")
    latest = spark.sql("select * from values ('High'), ('Low'), (null), ('Low') as t(risk_band)")
    assert tuple(decisions.decision_baseline(value, cost, latest).first()) == (2000.0, 8.0, 0.1, 0.25)


ROLES = """select country, year, lower(job) as job_norm, job, q as quadrant, i as role_compensation_index, e as role_cost_efficiency,
    p as average_role_performance, m as compensation_match_share, n as employees_panel from values
    ('France', 2023, 'A', 'High cost + low performance', 1.5D, 0.5D, 3.0D, 1.0D, 10),
    ('France', 2023, 'B', 'High cost + low performance', 1.5D, 0.7D, 3.0D, 0.5D, 20),
    ('Luxembourg', 2023, 'C', 'Low cost + high performance', 0.5D, 1.8D, 4.0D, 0.0D, 5),
    ('Luxembourg', 2023, 'D', 'Low cost + high performance', 0.5D, 2.0D, 4.0D, 0.5D, 1),
    ('France', 2024, 'E', 'Data unavailable', null, null, null, 0.0D, 9),
    ('France', 2022, 'F', 'High cost + high performance', 1.1D, 1.0D, 4.0D, 1.0D, 9)
    as t(country, year, job, q, i, e, p, m, n)"""


def test_role_cost_summary_and_headline(spark):
    table = spark.sql(ROLES)
    # 2024 has no performance yet.  A and B cost the same, so the one with more people leads.
    assert tuple(roles.role_cost_summary(table).first()) == (2023, pytest.approx(1.25), 0.5, "B", None, "D")
    assert tuple(roles.role_cost_headline(table).first()) == (2023, 4, pytest.approx(1.25), 2024, 0.0, 0.0)
    older = table.where("year = 2023")
    assert tuple(roles.role_cost_headline(older).first())[3:] == (2023, 0.5, 0.5)
    assert tuple(roles.role_cost_headline(table.limit(0)).first()) == (None, 0, None, None, None, None)
    assert tuple(roles.role_cost_summary(table.limit(0)).first()) == (None,) * 6
    # Without any performance the latest year of all is shown.
    assert roles.role_cost_summary(table.withColumn("average_role_performance", F.lit(None).cast("double"))).first()["year"] == 2024


def test_country_trend_matrix(spark):
    summary = spark.sql("""select country, year, x as avg_role_compensation_index, x * 2 as avg_role_cost_efficiency,
        x * 3 as avg_normalized_role_performance, x * 4 as efficiency_risk_share, null as retention_risk_share
        from values ('France', 2023, 1.0D), ('Luxembourg', 2023, 0.5D), ('France', 2024, 2.0D) as t(country, year, x)""")
    got = {(r["year"], r["measure"]): (r["france"], r["luxembourg"]) for r in roles.country_trend_matrix(summary).collect()}
    assert len(got) == 10
    assert got[2023, "avg_role_cost_efficiency"] == (2.0, 1.0) and got[2024, "efficiency_risk_share"] == (8.0, None)
    assert got[2023, "retention_risk_share"] == (None, None)


def test_dataset_fills_gaps_with_medians(spark):
    features = ModelParams().features
    rows = [(str(n), x, label) for n, (x, label) in enumerate([(1.0, 1), (2.0, 0), (7.0, None), (None, 0)])]
    risk_table = spark.createDataFrame(rows, "employee_id string, x double, left_next_6m int").select(
        "employee_id", F.lit("2024-01-01").cast("date").alias("period"), "left_next_6m",
        *((F.col("x") if i else F.lit(None).cast("double")).alias(f) for i, f in enumerate(features)))
    got = {r["employee_id"]: r for r in attrition.attrition_dataset(risk_table).collect()}
    assert got["3"][features[1]] == 2.0 and got["0"][features[1]] == 1.0
    assert {r[features[0]] for r in got.values()} == {0.0}
    assert [got[n]["labelled"] for n in "0123"] == [True, True, False, True]


def test_segments_of_well_separated_groups(spark):
    features = SegmentParams().features
    # Four groups of people far apart, and one person whose performance is unknown.
    rows = [(f"{g}{n}", "2024-02-01", *(float(10 ** i * (g >> i % 3 & 1) + n % 3 / 100) for i in range(len(features))), g / 10)
            for g in (1, 2, 4, 8) for n in range(10)]
    rows += [("10x", "2024-02-01", *rows[0][2:6], None, 0.1), ("gone", "2024-01-01", *[0.0] * len(features), 0.9)]
    table = spark.createDataFrame(rows, f"employee_id string, month string, {', '.join(f + ' double' for f in features)}, risk_score double"
                                  ).withColumn("period", F.to_date("month")).drop("month")
    found = {}
    for at_once in (1, 4):
        p = SegmentParams(k=4, starts=6, starts_at_once=at_once)
        result = segments.workforce_segments(table, p)
        found[at_once] = {r["employee_id"]: r["segment_id"] for r in result.segments.collect()}
    assert found[1] == found[4] and len(found[1]) == 41
    assert all(len({s for e, s in found[1].items() if e[0] == str(g)}) == 1 for g in (1, 2, 4, 8)) and set(found[1].values()) == set(range(4))
    profile = {r["segment_id"]: r for r in segments.segment_profile(result.segments, result.imputed, p).collect()}
    first = profile[found[1]["20"]]
    assert first["employees"] == 10 and first["avg_risk_score"] == pytest.approx(0.2)
    assert first[f"avg_{features[1]}"] == pytest.approx(10 + 0.9 / 100)
    names = spark.createDataFrame([(n, f"P{n}") for n in range(4)], "segment_id int, persona string")
    people = {r["employee_id"]: r for r in segments.segment_members(result.segments, names, result.imputed, p).collect()}
    assert people["43"]["persona"] == f"P{found[1]['43']}" and people["43"][features[2]] == pytest.approx(100.0)
    # The unknown value became the month's median.
    assert people["10x"][features[4]] == pytest.approx(0.01)


def test_decision_run_reports_what_its_tables_say(spark, data_root):
    ws = Workspace(spark, os.path.join(data_root, "sf0.001"), model_params=ModelParams(trees=3, min_positives=5),
                   segment_params=SegmentParams(starts=2)).sharing("attrition_risk", "absence_cost")
    got = {r["metric"]: r["value"] for r in jobs.decision_prototype(spark, ws.base_dir, ws=ws).collect()}
    advice = ws.recommendations.agg(F.count("*"), F.sum("indicative_cost_eur"), F.sum("estimated_value_protected_eur")).first()
    assert (got["employees_recommended"], got["total_indicative_cost_eur"], got["total_value_protected_eur"]) == pytest.approx(tuple(advice))
    assert got["employees_recommended"] == ws.latest_risk.count() and got["segments"] == ws.segment_profile.count() == 5
    assert got["best_scenario_delta_total_eur"] == pytest.approx(reports.scenario_projection(spark, ws.base_dir, ws).agg(
        F.max("delta_total_eur")).first()[0])

"""Table operators and model helpers against brute-force Python on small built rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffmetrics.ml import attrition as ml
from staffmetrics.ml import segments as sg
from staffmetrics.operators.ordered import dedupe_ordered, first_by_row, last_by_row, latest_rows
from staffmetrics.operators.panel import forward_absence_label, observed_months, trailing_sums
from staffmetrics.operators.stats import equal_width_histogram, exact_quantile, exact_quantiles, rank_cutoff
from staffmetrics.params import DEFAULT_LEVERS, ModelParams
from staffmetrics.plans import decisions as de


@pytest.mark.parametrize("n,accuracy", [(1, 100), (7, 100), (500, 100), (3000, 50)])
def test_exact_quantile_matches_numpy(spark, n, accuracy):
    rng = random.Random(n)
    values = [rng.random() * 10 for _ in range(n)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for q in (0.0, 0.33, 0.5, 0.9, 1.0):
        got = exact_quantile(df, "x", q, "v", accuracy).first()["v"]
        assert got == pytest.approx(float(np.percentile([v for v in values if v is not None], q * 100)))


@pytest.mark.parametrize("n,accuracy", [(0, 100), (2, 100), (900, 100), (4000, 50)])
def test_exact_quantiles_share_passes_and_match_numpy(spark, n, accuracy):
    rng = random.Random(n + 1)
    # Ties, NULLs and a NaN mixed in; NULL and NaN are ignored.
    values = [float(rng.randint(0, 40)) / 4 for _ in range(n // 2)] + [rng.random() for _ in range(n - n // 2)]
    df = spark.createDataFrame([(v,) for v in values + [None, float("nan")]], "x double")
    probs = [0.0, 0.1, 0.33, 0.67, 0.9, 1.0]
    got = exact_quantiles(df, "x", probs, [f"q{i}" for i in range(len(probs))], accuracy).collect()
    assert len(got) == 1
    for i, q in enumerate(probs):
        if not values:
            assert got[0][f"q{i}"] is None
        else:
            assert got[0][f"q{i}"] == pytest.approx(float(np.percentile(values, q * 100)))


def test_rank_cutoff_selects_k_lowest(spark):
    rng = random.Random(3)
    rows = [(g, rng.getrandbits(40)) for g in (0, 1) for _ in range(300 if g == 0 else 41)]
    df = spark.createDataFrame(rows, "g int, h long")
    cuts = {r["g"]: r for r in rank_cutoff(df, "h", "g", 0.25, accuracy=50).collect()}
    for g in (0, 1):
        vals = sorted(h for gg, h in rows if gg == g)
        k = cuts[g]["k"]
        assert k == round(0.25 * len(vals))
        assert cuts[g]["cutoff"] == vals[k - 1]


def test_equal_width_histogram_keeps_every_row(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 0, 1, 2.5, 9, 10, 10]] + [(None,)], "x double")
    rows = equal_width_histogram(df, "x", 10).orderBy("bin").collect()
    assert [r["bin"] for r in rows] == list(range(1, 11))
    assert sum(r["count"] for r in rows) == 7
    assert rows[0]["count"] == 3 and rows[-1]["count"] == 2


def test_dedupe_and_latest_rows(spark):
    df = spark.createDataFrame(
        [("a", 1, 5), ("a", 1, 7), ("b", 2, 1), ("b", 3, 2)], "k string, t int, row_id int"
    )
    last = dedupe_ordered(df, ["k"], [F.col("row_id").desc()]).orderBy("k").collect()
    assert [(r["k"], r["row_id"]) for r in last] == [("a", 7), ("b", 2)]
    assert [r["row_id"] for r in latest_rows(df, "t").collect()] == [2]


def test_forward_label_with_gaps_and_censoring(spark):
    months = [dt.date(2021, m, 1) for m in range(1, 13)]
    rows = [("stay", m) for m in months] + [("gone", m) for m in months[:4]]
    got = {(r["employee_id"], r["period"]): r["left_next_6m"]
           for r in forward_absence_label(spark.createDataFrame(rows, "employee_id string, period date"), 6).collect()}
    assert got[("stay", months[0])] == 0
    assert got[("gone", months[3])] == 1
    assert got[("stay", months[-1])] is None


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_roc_auc_matches_pair_count_with_ties(spark):
    rng = random.Random(11)
    scores = [round(rng.random(), 1) for _ in range(200)]
    labels = [int(rng.random() < 0.3 + 0.4 * s) for s in scores]
    df = spark.createDataFrame(list(zip(scores, labels)), "s double, left_next_6m int")
    assert ml.roc_auc(df, "s").first()["auc"] == pytest.approx(brute_auc(scores, labels))
    one_class = spark.createDataFrame([(0.2, 0), (0.4, 0)], "s double, left_next_6m int")
    assert ml.roc_auc(one_class, "s").first()["auc"] is None


def test_top_decile_capture_matches_brute_force(spark):
    rng = random.Random(5)
    scores = [round(rng.random(), 2) for _ in range(157)]
    labels = [int(rng.random() < s) for s in scores]
    df = spark.createDataFrame(list(zip(scores, labels)), "p double, left_next_6m int")
    got = ml.top_decile_capture(df, "p").first()
    thr = float(np.percentile(scores, 90))
    top = [(s, y) for s, y in zip(scores, labels) if s >= thr]
    assert got["threshold"] == pytest.approx(thr)
    assert got["top_rows"] == len(top)
    assert got["captured_leavers"] == sum(y for _, y in top)
    assert got["capture_rate"] == pytest.approx(sum(y for _, y in top) / max(sum(labels), 1))


def test_stratified_split_quarter_per_class_and_seeded(spark):
    rows = [(f"{i:09d}", dt.date(2022, 1 + i % 12, 1), int(i % 9 == 0), True) for i in range(600)]
    rows += [("000999999", dt.date(2022, 1, 1), None, False)]
    df = spark.createDataFrame(rows, "employee_id string, period date, left_next_6m int, labelled boolean")
    split = ml.stratified_split(df, ModelParams(min_positives=30))
    counts = {(r["left_next_6m"], r["split"]): r["count"] for r in split.groupBy("left_next_6m", "split").count().collect()}
    for label in (0, 1):
        n = sum(1 for r in rows if r[2] == label)
        assert abs(counts[(label, "test")] - 0.25 * n) <= 1
    again = ml.stratified_split(df, ModelParams(min_positives=30))
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))
    with pytest.raises(ValueError):
        ml.stratified_split(df, ModelParams(min_positives=100))


def test_personas_rules_and_numbering(spark):
    profile = spark.createDataFrame(
        [(0, 10, 100.0, 3.0, 30.0, 4.0), (1, 10, 300.0, 4.0, 5.0, 3.5), (2, 10, 6.0, 1.0, 5.0, 3.0),
         (3, 10, 100.0, 9.0, 5.0, 2.0), (4, 10, 100.0, 2.0, 5.0, 3.5), (5, 10, 100.0, 3.0, 10.0, 3.0)],
        "segment_id int, employees long, avg_tenure_months double, avg_absence_days_12m double, "
        "avg_training_hours_12m double, avg_performance_score double",
    )
    got = dict(sg.personas(profile).collect())
    assert got == {0: "Rising Stars", 1: "Loyal Anchors", 2: "New Joiners", 3: "Disengagement Watch",
                   4: "Capability Builders", 5: "Capability Builders #2"}


def test_scenario_projection_formulas(spark):
    base = spark.createDataFrame([(100000.0, 50.0, 0.04, 0.3)],
                                 "hcva_per_fte double, avg_fte double, absence_drag double, high_risk_share double")
    got = {r["scenario"]: r for r in de.scenario_projection(base, de.lever_table(spark)).collect()}
    a = (1 - max(0.0, 0.04 - 0.01)) / max(1 - 0.04, 1e-9)
    b = 1 + 0.3 * 0.25 * 0.10
    for lever, factor in zip(DEFAULT_LEVERS, (a, b, a * b)):
        row = got[lever.scenario]
        assert row["hcva_per_fte_after"] == pytest.approx(100000.0 * factor)
        assert row["delta_total_eur"] == pytest.approx((100000.0 * factor - 100000.0) * 50.0)
        assert row["assumption"] == lever.assumption


def test_recommendation_rules_first_match(spark):
    period = dt.date(2025, 6, 1)
    preds = spark.createDataFrame(
        [(e, period, p) for e, p in [("a", 0.1), ("b", 0.7), ("c", 0.2), ("d", 0.2), ("e", 0.2), ("f", 0.2),
                                     ("g", None)]] + [("a", dt.date(2025, 5, 1), 0.9)],
        "employee_id string, period date, attrition_probability double",
    )
    risk = spark.createDataFrame(
        [("a", period, 0.7, "Low", 0.0, 0.0, 0.0), ("b", period, 0.0, "Low", 0.0, 0.0, 0.0),
         ("c", period, 0.0, "Low", 0.6, 0.0, 0.0), ("d", period, 0.0, "Low", 0.0, 0.5, 0.0),
         ("e", period, 0.0, "Low", 0.0, 0.0, 0.9), ("f", period, None, "High", None, None, None),
         ("g", period, None, None, None, None, None)],
        "employee_id string, period date, new_joiner_risk double, risk_band string, high_absence_risk double, "
        "low_training_risk double, long_time_in_post_risk double",
    ).withColumns({"entity": F.lit("E"), "country": F.lit("France"), "job": F.lit("J")})
    baseline = spark.createDataFrame([(1000.0,)], "hcva_per_fte double")
    recs = {r["employee_id"]: r for r in de.recommendations(preds, risk, baseline).collect()}
    assert len(recs) == 7
    assert recs["a"]["recommended_program"] == "Onboarding buddy program"
    assert recs["b"]["recommended_program"].startswith("Retention conversation")
    assert recs["c"]["recommended_program"] == "Wellbeing check-in"
    assert recs["d"]["recommended_program"] == "Learning sprint (5 days)"
    assert recs["e"]["recommended_program"] == "Career-path planning workshop"
    assert recs["f"]["trigger"] == "high attrition risk"
    assert recs["g"]["recommended_program"] == "Learning sprint (5 days)"
    assert recs["b"]["estimated_value_protected_eur"] == round(1000.0 * 0.7 * 0.4)
    assert recs["b"]["indicative_roi_x"] == pytest.approx(round(1000.0 * 0.7 * 0.4 / 1500.0, 2))
    assert recs["a"]["persona"] == "Workforce"
    summary = {r["recommended_program"]: r for r in de.program_summary(de.recommendations(preds, risk, baseline)).collect()}
    assert summary["Total"]["employees"] == 7
    assert summary["Total"]["total_indicative_cost_eur"] == pytest.approx(sum(r["indicative_cost_eur"] for r in recs.values()))


def test_first_line_per_key_sorts_nothing_before_the_shuffle(spark):
    df = spark.createDataFrame([("a", 1, 2, "late"), ("a", 1, 1, "early"), ("b", 1, 3, "only"), (None, 1, 5, "no id")],
                               "k string, m int, row_id int, v string")
    first, last = first_by_row(df, ["k", "m"]), last_by_row(df, ["k", "m"])
    assert sorted(r["v"] for r in first.collect()) == ["early", "no id", "only"]
    assert sorted(r["v"] for r in last.collect()) == ["late", "no id", "only"]
    for picked in (first, last):
        plan = picked._jdf.queryExecution().executedPlan().toString()
        assert "Sort [" not in plan.rsplit("Exchange", 1)[1]


def test_leave_label_finds_the_panel_in_place(spark):
    rows = spark.createDataFrame([(1, "a", dt.date(2024, 1, 1)), (2, "a", dt.date(2024, 1, 1)), (3, "a", dt.date(2024, 2, 1))],
                                 "row_id long, employee_id string, period date")
    events = spark.createDataFrame([("a", dt.date(2024, 1, 1), 2.0), ("a", dt.date(2024, 2, 1), 3.0)],
                                   "employee_id string, period date, days double")
    panel = first_by_row(rows, ["employee_id", "period"], deal_by=["employee_id"])
    calendar = observed_months(rows).localCheckpoint()
    summed = trailing_sums(forward_absence_label(panel, calendar=calendar), events, ["days"], calendar=calendar)
    # Once when it is read, and once when the events are put among its months.
    assert summed._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(employee_id") == 2
    assert sorted((r["row_id"], r["days_12m"]) for r in summed.collect()) == [(1, 2.0), (3, 5.0)]

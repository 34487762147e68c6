"""Inputs at the edge of what the extracts may hold, with results worked out by hand."""

from __future__ import annotations

import re
import sys
import unicodedata

import pytest
from pyspark.sql import functions as F

from staffmetrics.functions.columns import normalize_text, whole_number_to_int
from staffmetrics.operators.ordered import ranked
from staffmetrics.plans import decisions, risk, value
from staffmetrics.sources.canonical import canonical_training, training_quarantine
from staffmetrics.sources.tables import MissingColumnsError, read_table


def test_optional_columns_survive_in_any_file_order(spark, tmp_path):
    columns = "row_id long, employee_code string, absence_date string, absence_days string"
    for order in ((0, 1), (1, 0)):
        folder = tmp_path / f"{order[0]}" / "absence_lines.parquet"
        for n in order:
            lines = spark.createDataFrame([(n, "1", "2024-01-02", "1")], columns).coalesce(1)
            (lines.withColumn("reason_group", F.lit("ill")) if n else lines).write.mode("append").parquet(str(folder))
        got = read_table(spark, str(folder.parent), "absence_lines").orderBy("row_id").collect()
        assert [r["reason_group"] for r in got] == [None, "ill"]
    lines.drop("absence_days").write.parquet(str(tmp_path / "bad" / "absence_lines.parquet"))
    with pytest.raises(MissingColumnsError, match="absence_days"):
        read_table(spark, str(tmp_path / "bad"), "absence_lines")


def test_text_folding_agrees_with_compatibility_decomposition(spark):
    fold = lambda s: unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode()
    chars = [chr(i) for i in range(0x80, sys.maxunicode + 1) if not 0xD800 <= i <= 0xDFFF and fold(chr(i))]
    texts = ["Grade Ⅳ", "5 ㎡", "Chef d’équipe", "plain  TEXT!", "\U0001d400b", *(f"a{c}b" for c in chars)]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", normalize_text("t").alias("n")).collect()
    want = lambda t: re.sub("[^a-z0-9]+", " ", fold(t).lower()).strip()
    assert len(chars) > 2000 and not [r for r in got if r["n"] != want(r["t"])]


def test_years_no_calendar_has(spark):
    years = spark.createDataFrame([("99999999999",), ("2023.0",), ("2023.5",)], "y string")
    assert [r[0] for r in years.select(whole_number_to_int("y")).collect()] == [None, 2023, None]
    columns = ("row_id long, employee_code string, total_training_hours string, session_start_date string, "
               "session_end_date string, year int, status string, session_id string, certifications string")
    raw = spark.createDataFrame([(n, "7", "1", None, None, y, None, None, None) for n, y in enumerate((2000000000, 2022))], columns)
    assert [r["row_id"] for r in canonical_training(raw).collect()] == [1]
    bad = training_quarantine(raw)
    assert [(r["row_id"], r["quarantine_reason"]) for r in bad.collect()] == [(0, "no usable date")]


def test_unknown_drag_gives_unknown_value(spark):
    base = spark.createDataFrame([(1000.0, 10.0, None, 0.5)], "hcva_per_fte double, avg_fte double, absence_drag double, high_risk_share double")
    got = {r["scenario"][0]: r["hcva_per_fte_after"] for r in decisions.scenario_projection(base, decisions.lever_table(spark)).collect()}
    assert got == {"A": None, "B": pytest.approx(1012.5), "C": None}


def test_value_needs_fte_and_one_value_per_cell(spark):
    lines = [("group", "Net Banking Income (PNB)", 2024, "10")]
    ledger = lambda rows: spark.createDataFrame(rows, "scope string, metric string, year int, value_raw string")
    fte = spark.createDataFrame([("group", 2024, "2"), ("europe", 2024, "1")], "scope string, year int, avg_fte string")
    with pytest.raises(ValueError, match="europe, group"):
        value.value_creation(ledger(lines), fte.withColumn("avg_fte", F.lit("n/d")))
    assert value.value_creation(ledger(lines * 2), fte).first()["revenue_per_fte"] == 5
    with pytest.raises(Exception, match="two different values"):
        value.value_creation(ledger([*lines, ("group", "Net Banking Income (PNB)", 2024, "11")]), fte).collect()


def test_ranks_have_no_gaps(spark):
    df = spark.range(1000).withColumn("v", F.col("id") % 7).repartition(5)
    got = {r["id"]: r["rank"] for r in ranked(df, F.desc("v"), F.asc("id")).collect()}
    assert [i for i, _ in sorted(got.items(), key=lambda x: x[1])] == sorted(range(1000), key=lambda i: (-(i % 7), i))
    assert sorted(got.values()) == list(range(1, 1001))


def test_scenarios_per_entity_and_latest_months(spark):
    drag = spark.createDataFrame([(2024, "A", 10.0, 0.02, 5.0), (2024, "B", 4.0, None, 5.0)],
                                 "year int, entity string, avg_active_employees double, absence_drag_proxy double, hcva_per_fte double")
    scored = spark.sql("select * from values (date'2024-05-01','A','High'), (date'2024-06-01','A','High'), "
                       "(date'2024-06-01','A','Low'), (date'2024-05-01','B','High') as t(period, entity, risk_band)")
    got = {(r["entity"], r["scenario"][0]): r for r in decisions.entity_scenario_projection(
        decisions.entity_baselines(drag, scored), decisions.lever_table(spark)).collect()}
    assert len(got) == 6 and got["A", "A"]["hcva_per_fte_after"] == pytest.approx(5000 * 0.99 / 0.98)
    assert got["A", "B"]["delta_total_eur"] == pytest.approx(5000 * 0.5 * 0.25 * 0.1 * 10)
    assert got["B", "B"]["high_risk_share"] is None and got["B", "B"]["hcva_per_fte_after"] is None
    trend = spark.sql("select add_months(date'2023-01-01', cast(id as int)) as period from range(20)")
    months = [r["period"].isoformat()[:7] for r in risk.recent_risk_trend(trend).collect()]
    assert months[0] == "2023-09" and months[-1] == "2024-08" and len(months) == 12

"""Written tables: dealt by employee, in versions, and with what their logs know."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from staffmetrics.operators import members, stats
from staffmetrics.plans.absence import absence_cells
from staffmetrics.plans.workspace import Workspace
from staffmetrics.sources import tables
from staffmetrics.sources.dealt import LINES_PER_PARTITION, deal, make_room
from staffmetrics.sources.sinks import materialize
from tests.conftest import assert_same_rows, rows_of

EMPLOYEE_TABLES = ("staff", "absence", "training", "appraisals", "quick_surveys", "cold_surveys")


def shuffles(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_tables_dealt_by_employee_are_not_shuffled_by_employee_again(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    dealt, plain = Workspace(spark, base).dealt_by_employee(*EMPLOYEE_TABLES), Workspace(spark, base)
    for name in ("employee_month", "risk_features", "employee_year", "employee_year_roles", "dimension", "absence_fact", "learning"):
        got, want = getattr(dealt, name), getattr(plain, name)
        assert any("employee_id" in line for line in shuffles(want)), name
        assert not [line for line in shuffles(got) if "employee_id" in line or "dealt_by" in line], name
        assert got.columns == want.columns
        assert_same_rows(rows_of(got), rows_of(want))


def test_dealing_keeps_null_keys_and_repeated_rows(spark):
    rows = [("a", 1), ("a", 1), (None, 2), ("", 3), ("b", None)]
    table = deal(spark.createDataFrame(rows, "employee_id string, x int").select("x", "employee_id"), "employee_id")
    assert table.columns == ["x", "employee_id"]
    assert rows_of(table) == sorted(((x, key) for key, x in rows), key=repr)


def test_tasks_over_large_staff_tables_get_no_more_lines(spark, tmp_path):
    name, before = "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    spark.range(3 * LINES_PER_PARTITION + 1).select(
        F.col("id").alias("row_id"), F.lit("France").alias("country"), F.lit("2024-01-01").cast("date").alias("period"),
        F.col("id").cast("string").alias("employee_id")).write.parquet(f"{tmp_path}/staff_months.parquet")
    try:
        spark.conf.set(name, 2)
        panel = Workspace(spark, str(tmp_path)).employee_month
        assert int(spark.conf.get(name)) == 4
        assert len(deal(panel, "employee_id").inputFiles()) == 4
        make_room(spark.range(10), 5)
        assert int(spark.conf.get(name)) == 4
    finally:
        spark.conf.set(name, before)


def months(spark, *values):
    return spark.createDataFrame([(v, i) for i, v in enumerate(values)], "month string, n int").select(
        F.to_date("month").alias("period"), "n")


def test_absence_roll_ups_from_cells_equal_those_from_the_fact(spark, data_root):
    ws = Workspace(spark, os.path.join(data_root, "sf0.01")).sharing("absence_fact", "dimension", "finance")
    merged = Workspace(spark, ws.base_dir)
    for name in ("dimension", "finance"):
        merged.use_written(name, getattr(ws, name))
    merged.use_written("absence_totals", materialize(absence_cells(ws.absence_fact)))
    assert merged.absence_totals.count() < ws.absence_fact.count() and "employee_id" not in merged.absence_totals.columns
    for name in ("monthly_drag", "entity_year_drag", "reason_group_year_drag", "reason_detail_year_drag"):
        assert_same_rows(rows_of(getattr(merged, name)), rows_of(getattr(ws, name)))


def test_cells_count_members_at_the_edges_of_words(spark):
    rows = spark.createDataFrame([(g, n, 1.0) for g, numbers in {"a": [0, 63, 64], "b": [63, 63, 127], None: [64]}.items()
                                  for n in numbers], "g string, number long, days double")
    table = members.cells(rows, ["g"], ["days"])
    assert rows_of(members.merged(table, ["g"], ["days"], "n")) == sorted([("a", 3.0, 3), ("b", 3.0, 2), (None, 1.0, 1)], key=repr)
    assert members.merged(table, [], ["days"], "n").first()["n"] == 4


@pytest.mark.parametrize("size", [0, 1, 7, 300000])
def test_exact_quantiles_from_stored_sketches(spark, size):
    df = spark.range(size).select((F.col("id") % 13).alias("month"), F.when(F.col("id") % 50 != 7, F.xxhash64("id") / 1e18).alias("x"))
    sketches = materialize(stats.quantile_sketches(df, "x", ["month"]))
    got = stats.exact_quantiles(df, "x", [0.33, 0.67, 1.0], ["a", "b", "c"], sketches=sketches).first()
    want = df.agg(F.percentile("x", F.array(F.lit(0.33), F.lit(0.67), F.lit(1.0)))).first()[0]
    assert list(got) == (pytest.approx(want) if want else [None] * 3)


def test_only_new_files_are_opened_for_their_columns(spark, tmp_path, monkeypatch):
    folder, lists, opened = tmp_path / "fte_grid.parquet", str(tmp_path / "lists"), []
    plain = tables._merged_columns
    monkeypatch.setattr(tables, "_merged_columns", lambda session, *paths: opened.append(paths) or plain(session, *paths))

    def deliver(columns: str, *row) -> None:
        spark.createDataFrame([row], columns).coalesce(1).write.mode("append").parquet(str(folder))

    read = lambda: rows_of(tables.read_table(spark, str(tmp_path), "fte_grid", lists))
    monkeypatch.setitem(tables.REQUIRED_COLUMNS, "fte_grid", ("scope", "avg_fte"))
    deliver("scope string, avg_fte string", "group", "5")
    assert read() == [("group", None, "5")] and read() == [("group", None, "5")]
    assert opened == [(str(folder),)]
    deliver("year int, scope string, avg_fte string", 2024, "group", "6")
    assert read() == read() == sorted([("group", None, "5"), ("group", 2024, "6")], key=repr)
    # The second file may be listed first; it has all columns, and then no other footer matters.
    assert len(opened) <= 2 and all(len(paths) == 1 for paths in opened)
    monkeypatch.setitem(tables.RAW_SCHEMAS, "fte_grid", tables._schema(*((n, tables.S) for n in ("scope", "avg_fte", "note"))))
    read()
    deliver("note string, scope string, avg_fte string", "late", "europe", "7")
    assert ("europe", "7", "late") in read() and len(opened) <= 3 and not any("part" not in p for paths in opened[1:] for p in paths)

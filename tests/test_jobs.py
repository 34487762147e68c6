"""The whole-family job: every published table exists and is partitioned on its own columns."""

from __future__ import annotations

import os

from staffmetrics import reports
from staffmetrics.plans import jobs
from tests.conftest import assert_same_rows, rows_of


def test_partition_columns_belong_to_published_tables(spark, data_root):
    published = {t for tables in jobs.FAMILY_TABLES.values() for t in tables}
    assert set(jobs.PARTITION_COLUMNS) <= published
    base = os.path.join(data_root, "sf0.001")
    for table, cols in jobs.PARTITION_COLUMNS.items():
        columns = getattr(reports, table)(spark, base).columns
        assert set(cols) <= set(columns), table


def test_every_published_table_has_a_report():
    for tables in [*jobs.FAMILY_TABLES.values(), jobs.DECISION_TABLES]:
        for table in tables:
            assert callable(getattr(reports, table))


def test_whole_job_writes_what_the_single_reports_return(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    listing = {r["table"]: r for r in jobs.run_all_kpis(spark, base, str(tmp_path)).collect()}
    assert set(listing) == {t for tables in jobs.FAMILY_TABLES.values() for t in tables}
    for table in ("canonical_absence", "latest_risk_table", "risk_summary", "learning_summary", "absence_summary",
                  "top_absence_loads", "role_cost_summary", "entity_year_drag"):
        single = getattr(reports, table)(spark, base)
        stored = spark.read.schema(single.schema).parquet(listing[table]["path"]).select(*single.columns)
        want = rows_of(single)
        assert listing[table]["rows"] == len(want)
        assert_same_rows(rows_of(stored), want)

"""The streamed absence fact equals the batch fact, across waves and a restart."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from staffmetrics.plans import absence as ab
from staffmetrics.sources import canonical as cn
from staffmetrics.sources.tables import RAW_SCHEMAS, conform
from staffmetrics.streaming import absence_fact as stream
from staffmetrics.streaming.absence_fact import read_fact, start_absence_fact_stream

KEYS = list(ab.FACT_KEYS)


def staff(spark):
    rows = [
        (1, "000000001", dt.date(2023, 1, 31), "France", "FR", "Head office", "Analyst", "a", "F", "CDI", "1/1/2020", "1/1/2022"),
        (2, "000000001", dt.date(2023, 2, 28), "France", "FR", "Head office", "Analyst", "a", "F", "CDI", "1/1/2020", "1/1/2022"),
        (3, "000000001", dt.date(2023, 2, 28), "France", "FR", "Branch", "Analyst", "a", "F", "CDI", "1/1/2020", "1/1/2022"),
        (4, "000000002", dt.date(2023, 1, 31), "Luxembourg", "LU", "Fund unit", "Clerk", "b", "M", "CDD", "2022-06-01", None),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMAS["staff_months"])


def lines(spark):
    # Made-up absence journal lines: repeats, a correction, a decimal comma, an unknown employee,
    # a missing company and a late line for an old month.
    rows = [
        (10, "absences_2023.xlsx", "000000001", "03/01/2023", "1", "Maladie", "Maladie", "SOC-1"),
        (11, "absences_2023.xlsx", "000000001", "03/01/2023", "1", "Maladie", "Maladie", "SOC-1"),
        (12, "absences_2023.xlsx", "000000001", "2023-02-14", "0.5", "RTT", None, "SOC-1"),
        (13, "absences_2023.xlsx", " 000000002 ", "15/01/2023 00:00:00", "0,5", "Congés", "Congés", "SOC-2"),
        (14, "absences_2023.xlsx", "000000009", "20/01/2023", "1", None, None, "SOC-9"),
        (15, "absences_2023.xlsx", "000000002", "16/01/2023", "1", "Congés", "Congés", None),
        (16, "corrections.xlsx", "000000001", "03/01/2023", "-1", "Maladie", "Maladie", "SOC-1"),
        (17, "corrections.xlsx", "000000002", "17/01/2023", "1", "Congés", "Congés", "SOC-2"),
        (18, "corrections.xlsx", "nan", "17/01/2023", "1", "Congés", "Congés", "SOC-2"),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMAS["absence_lines"])


def test_stream_in_waves_with_restart_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="absence-stream-", dir="/tmp")
    raw = lines(spark)
    dimension = ab.panel_dimension(cn.canonical_staff_months(conform(staff(spark), "staff_months")))
    waves = [raw.filter("source_file = 'absences_2023.xlsx'"), raw.filter("source_file = 'corrections.xlsx'")]
    for wave in waves:
        wave.repartition(2).write.mode("append").parquet(f"{root}/lines")
        query = start_absence_fact_stream(spark, f"{root}/lines", dimension, f"{root}/fact", f"{root}/checkpoint",
                                          max_files_per_trigger=1)
        query.awaitTermination()
    # A restart with no new file changes nothing.
    start_absence_fact_stream(spark, f"{root}/lines", dimension, f"{root}/fact", f"{root}/checkpoint").awaitTermination()
    got = sorted(tuple(r) for r in read_fact(spark, f"{root}/fact").select(*KEYS, "total_absence_days").collect())
    batch = ab.absence_fact(ab.absence_standardized(cn.canonical_absence(conform(raw, "absence_lines"))), dimension)
    want = sorted(tuple(r) for r in batch.select(*KEYS, "total_absence_days").collect())
    assert got == want
    by_key = {(r[0], r[4], r[6]): r[-1] for r in got}
    assert by_key[("000000001", "Head office", "Maladie")] == 2.0
    assert by_key[("000000002", "Fund unit", "Congés")] == 1.0
    assert by_key[("000000009", "SOC-9", "Unknown")] == 1.0


def test_replayed_batch_is_not_counted_twice(spark):
    from staffmetrics.streaming.absence_fact import upsert_batch

    root = tempfile.mkdtemp(prefix="absence-upsert-", dir="/tmp")
    dimension = ab.panel_dimension(cn.canonical_staff_months(conform(staff(spark), "staff_months")))
    delta = ab.absence_fact(ab.absence_standardized(cn.canonical_absence(conform(lines(spark), "absence_lines"))),
                            dimension)
    upsert_batch(delta, 0, f"{root}/fact")
    upsert_batch(delta, 0, f"{root}/fact")
    once = sorted(tuple(r) for r in delta.select(*KEYS, "total_absence_days").collect())
    assert sorted(tuple(r) for r in read_fact(spark, f"{root}/fact").collect()) == once
    upsert_batch(delta, 1, f"{root}/fact")
    doubled = {tuple(r[:-1]): r[-1] for r in read_fact(spark, f"{root}/fact").collect()}
    assert all(doubled[row[:-1]] == 2 * row[-1] for row in once)


@pytest.mark.parametrize("after_publishing", [False, True])
def test_stop_within_a_batch_loses_and_repeats_nothing(spark, monkeypatch, after_publishing):
    root = tempfile.mkdtemp(prefix="absence-stop-", dir="/tmp")
    raw = lines(spark)
    dimension = ab.panel_dimension(cn.canonical_staff_months(conform(staff(spark), "staff_months")))

    def deliver(wave):
        wave.coalesce(1).write.mode("append").parquet(f"{root}/lines")
        start_absence_fact_stream(spark, f"{root}/lines", dimension, f"{root}/fact", f"{root}/checkpoint").awaitTermination()

    def total():
        return {tuple(r)[:-1]: r["total_absence_days"] for r in read_fact(spark, f"{root}/fact").collect()}

    deliver(raw.filter("source_file = 'absences_2023.xlsx'"))
    before, publish = total(), stream.publish_parts

    def stopped(*args):
        if after_publishing:
            publish(*args)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(stream, "publish_parts", stopped)
    with pytest.raises(StreamingQueryException):
        deliver(raw.filter("source_file = 'corrections.xlsx'"))
    monkeypatch.undo()
    batch = ab.absence_fact(ab.absence_standardized(cn.canonical_absence(conform(raw, "absence_lines"))), dimension)
    want = {tuple(r)[:-1]: r["total_absence_days"] for r in batch.select(*KEYS, "total_absence_days").collect()}
    assert total() == (want if after_publishing else before)
    deliver(raw.limit(0))
    assert total() == want

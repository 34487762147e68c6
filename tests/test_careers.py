"""Histories of made-up careers: spells, late lines and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from staffmetrics.operators.panel import observed_months
from staffmetrics.plans.careers import spells, stretches
from staffmetrics.sources.tables import RAW_SCHEMAS
from staffmetrics.streaming import career_history as stream

PANEL = "employee_id string, period date, entity string, job string"


def month(n: int) -> dt.date:
    return dt.date(2022 + (n - 1) // 12, (n - 1) % 12 + 1, 1)


def history(table) -> dict:
    """Spells by employee, with months as numbers from January 2022."""
    number = lambda d: (d.year - 2022) * 12 + d.month
    found = {}
    for r in sorted(table.collect(), key=lambda r: (r["employee_id"], r["valid_from"])):
        found.setdefault(r["employee_id"], []).append(
            (number(r["valid_from"]), number(r["valid_to"]), r["entity"], r["job"], r["months"], r["began"], r["ended"]))
    return found


def test_spells_begin_and_end_as_defined(spark):
    rows = [("all", n, "A", "Clerk") for n in range(1, 21) if n != 10]  # nobody is there in month 10
    rows += [("away", 1, "A", "Clerk"), ("away", 8, "B", "Clerk"), ("away", 14, "B", "clerk!")]
    rows += [("over", 5, "A", "Clerk"), ("over", 12, "A", "Clerk"), ("over", 14, "B", "Cook")]
    rows += [("gaps", 1, None, None), ("gaps", 2, "A", "-"), ("gaps", 3, None, "Chef"), ("gaps", 4, "A", None), ("gaps", 5, "A", "Cook"),
             ("gaps", 15, None, " ")]
    panel = spark.createDataFrame([(e, month(n), entity, job) for e, n, entity, job in rows], PANEL)
    assert history(spells(stretches(panel), observed_months(panel))) == {
        "all": [(1, 20, "A", "Clerk", 19, "first", "open")],
        # Six months without them make a return; the four observed ones between months 8 and 14 don't, nor do other spellings.
        "away": [(1, 1, "A", "Clerk", 1, "first", "left"), (8, 14, "B", "clerk!", 2, "return", "left")],
        # Six calendar months lie between 5 and 12, but one of them was observed for nobody.
        "over": [(5, 12, "A", "Clerk", 2, "first", "change"), (14, 14, "B", "Cook", 1, "transfer", "left")],
        "gaps": [(1, 4, "A", "Chef", 4, "first", "change"), (5, 5, "A", "Cook", 1, "job", "left"), (15, 15, "A", "Cook", 1, "return", "open")],
    }


def lines(spark, rows):
    """Made-up raw staff lines from (row, employee, month, entity, job)."""
    return spark.createDataFrame([(i, e, month(n), "France", "FR", entity, job, "a", "F", "CDI", None, None)
                                  for i, e, n, entity, job in rows], RAW_SCHEMAS["staff_months"])


@pytest.mark.parametrize("after_publishing", [False, True])
def test_late_lines_correct_the_written_history(spark, monkeypatch, after_publishing):
    root = tempfile.mkdtemp(prefix="careers-", dir="/tmp")

    def deliver(rows):
        lines(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/lines")
        stream.start_career_history_stream(spark, f"{root}/lines", f"{root}/history", f"{root}/checkpoint", groups=3).awaitTermination()

    now = lambda: history(stream.read_history(spark, f"{root}/history"))
    assert now() == {}
    deliver([(n, "1", n, "A", "Clerk") for n in (1, 2, 9)] + [(20 + n, "2", n, "A", "Clerk") for n in (1, 2, 4, 5, 6, 7, 9)])
    first = {"1": [(1, 9, "A", "Clerk", 3, "first", "open")], "2": [(1, 9, "A", "Clerk", 7, "first", "open")]}
    assert now() == first
    # Employee 3 shows month 3, so employee 1 was away for six; a correction moves employee 2, an outdated line doesn't.
    late = [(50, "3", 3, "B", "Cook"), (51, "3", 8, "B", "Cook"), (52, "2", 9, "C", "Clerk"), (0, "2", 7, "D", "Clerk"), (53, None, 9, "A", "Clerk")]
    want = {"1": [(1, 2, "A", "Clerk", 2, "first", "left"), (9, 9, "A", "Clerk", 1, "return", "open")],
            "2": [(1, 7, "A", "Clerk", 6, "first", "change"), (9, 9, "C", "Clerk", 1, "transfer", "open")],
            "3": [(3, 8, "B", "Cook", 2, "first", "open")]}
    publish = stream.publish_parts

    def stopped(*args):
        if after_publishing:
            publish(*args)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(stream, "publish_parts", stopped)
    with pytest.raises(StreamingQueryException):
        deliver(late)
    monkeypatch.undo()
    assert now() == (want if after_publishing else first)
    deliver([])
    assert now() == want

"""The workforce valued as an asset, on made-up roles and careers."""

from __future__ import annotations

import pytest

from staffmetrics.plans.assets import human_asset_total, human_asset_value

ROLES = "employee_id string, year int, country string, job_norm string"
PAY = "country string, year int, job_norm string, average_total_compensation double"


def test_values_follow_moves_pay_and_leaving(spark):
    # Of two clerks one becomes a manager and one leaves; managers stay; the cook is new in the last year.
    careers = [("a", 2021, "France", "clerk"), ("a", 2022, "France", "manager"), ("a", 2023, "France", "manager"),
               ("b", 2021, "France", "clerk"), ("b", 2023, "France", "clerk"), ("c", 2023, "France", "cook")]
    pay = [("France", 2020, "clerk", 100.0), ("France", 2021, "clerk", 20.0), ("France", 2022, "clerk", None),
           ("France", 2021, "manager", 50.0), ("France", 2021, "pilot", 90.0)]
    values = human_asset_value(spark.createDataFrame(careers, ROLES), spark.createDataFrame(pay, PAY)).cache()
    found = {r["job_norm"]: r for r in values.collect()}
    manager = 50 / (1 - 1 / 1.05)
    # One of the three employee-years before the last year ends in no role; the cook's pay is the median of 20, 50 and 90.
    cook = 50 / (1 - 2 / 3 / 1.05)
    want = {"manager": (1, 50, 1, 0, manager), "clerk": (1, 20, 0, 0.5, 20 + 0.5 * manager / 1.05), "cook": (1, 50, 2 / 3, 1 / 3, cook)}
    assert set(found) == set(want)
    for job, figures in want.items():
        assert [found[job][c] for c in ("employees", "pay", "stay_share", "leave_share", "value_per_employee")] == pytest.approx(figures)
    total = human_asset_total(values).first()
    assert total["employees"] == 3
    assert total["total_value"] == pytest.approx(sum(v[-1] for v in want.values()))


def test_a_single_year_empty_tables_and_other_rates(spark):
    pay = spark.createDataFrame([("France", 2021, "clerk", 20.0)], PAY)
    # Nobody has been seen to stay, so only this year's pay is expected; Luxembourg has no pay figures.
    one_year = spark.createDataFrame([("a", 2021, "France", "clerk"), ("b", 2021, "Luxembourg", "clerk")], ROLES)
    assert sorted((r["country"], r["leave_share"], r["total_value"]) for r in human_asset_value(one_year, pay).collect()) == [
        ("France", 1.0, 20.0), ("Luxembourg", 1.0, 0.0)]
    nobody = human_asset_value(one_year.limit(0), pay)
    assert nobody.count() == 0 and human_asset_total(nobody).first()["total_value"] == 0
    stays = spark.createDataFrame([("a", y, "France", "clerk") for y in (2021, 2022)], ROLES)
    assert human_asset_value(stays, pay, rate=0.25).first()["value_per_employee"] == pytest.approx(100)
    with pytest.raises(ValueError):
        human_asset_value(stays, pay, rate=0.0)

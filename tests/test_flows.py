"""Headcount movements and the split by employee, on made-up panels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from staffmetrics.ml.attrition import employee_split


def test_employee_split_keeps_people_together(spark):
    people = spark.range(400).select(F.col("id").cast("string").alias("employee_id"), (F.col("id") % 4 == 0).alias("leaver"))
    data = people.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(3)))).select(
        "employee_id", F.make_date(F.lit(2023), "month", F.lit(1)).alias("period"),
        (F.col("leaver") & (F.col("month") == 3)).cast("int").alias("left_next_6m"), F.lit(True).alias("labelled"))
    sides = employee_split(data).groupBy("employee_id").agg(
        F.collect_set("split").alias("split"), F.count("*").alias("n"), F.max("left_next_6m").alias("leaver")).collect()
    assert len(sides) == 400 and all(len(r["split"]) == 1 and r["n"] == 3 for r in sides)
    assert [sum(r["split"] == ["test"] and r["leaver"] == c for r in sides) for c in (0, 1)] == [75, 25]

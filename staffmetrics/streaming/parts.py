"""The log of a table that streams keep up to date part by part.

A part is a month or a group of employees.  The log names the folder that holds
each part now; a batch counts once the log has its file.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "batch long, part string, folder string"


def part_folders(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """The last applied batch (-1 before the first) and the folder that holds each part."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{path}/log")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1, {}
    rows = log.groupBy("part").agg(F.max("batch").alias("batch"), F.max_by("folder", "batch").alias("folder")).collect()
    return max((r["batch"] for r in rows), default=-1), {r["part"]: r["folder"] for r in rows}


def publish_parts(spark: SparkSession, path: str, batch_id: int, parts: Iterable[str], folder: str) -> None:
    """Let the batch count: one new file in the log, which appears whole or not at all."""
    rows = spark.createDataFrame([(batch_id, part, folder) for part in parts], LOG_SCHEMA)
    rows.coalesce(1).write.mode("append").parquet(f"{path}/log")

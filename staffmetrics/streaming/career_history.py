"""Streaming upkeep of each employee's history of entities and jobs.

Monthly staff lines arrive as Parquet files in a folder, late ones and
corrections among them.  Employees are dealt into groups by a hash of their id.
Each micro-batch adds its lines to the stored months of the groups it touches, the
last delivered line of a month winning, and makes the stretches of these groups
again, so a late line corrects what was written before.

A batch writes into a new folder and counts once the table's log names it, as
``staffmetrics.streaming.parts`` says: a stop at any point loses and repeats
nothing, and the result doesn't depend on how the lines were split into batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staffmetrics.operators.ordered import last_by_row
from staffmetrics.operators.panel import observed_months
from staffmetrics.plans.careers import spells, stretches
from staffmetrics.sources import canonical as cn
from staffmetrics.sources.sinks import materialize
from staffmetrics.sources.tables import RAW_SCHEMAS, conform
from staffmetrics.streaming.parts import part_folders, publish_parts

PANEL_SCHEMA = "row_id long, employee_id string, period date, entity string, job string"
STRETCH_SCHEMA = ("employee_id string, valid_from date, valid_to date, entity string, job string, months long, change string")
#: Groups of employees.  A table keeps the number it was begun with; a group should stay below a few million months.
GROUPS = 16


def _read(spark: SparkSession, path: str, table: str, schema: str, folders: dict[str, str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{path}/{folder}/{table}/part={part}" for part, folder in sorted(folders.items())))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history as of the last batch (empty before the first): one row per employee and spell."""
    folders = part_folders(spark, path)[1]
    months = materialize(observed_months(_read(spark, path, "panel", PANEL_SCHEMA, folders)))
    return spells(_read(spark, path, "stretches", STRETCH_SCHEMA, folders), months)


def upsert_lines(lines: DataFrame, batch_id: int, path: str, groups: int = GROUPS) -> None:
    """Add canonical staff lines to the stored history, unless the batch was applied before."""
    spark = lines.sparkSession
    last, folders = part_folders(spark, path)
    if batch_id <= last:
        return
    columns = spark.createDataFrame([], PANEL_SCHEMA).columns
    part = F.pmod(F.xxhash64("employee_id"), F.lit(groups)).cast("string")
    new = materialize(lines.select(*columns))
    touched = sorted(r["part"] for r in new.select(part.alias("part")).distinct().collect())
    if not touched:
        return
    stored = _read(spark, path, "panel", PANEL_SCHEMA, {p: folders[p] for p in touched if p in folders})
    folder = f"batch-{batch_id}-{uuid.uuid4().hex}"

    def write(table: DataFrame, name: str) -> None:
        table.withColumn("part", part).hint("rebalance", "part").write.partitionBy("part").parquet(f"{path}/{folder}/{name}")

    write(last_by_row(stored.unionByName(new), ["employee_id", "period"]), "panel")
    write(stretches(_read(spark, path, "panel", PANEL_SCHEMA, dict.fromkeys(touched, folder))), "stretches")
    publish_parts(spark, path, batch_id, touched, folder)


def start_career_history_stream(spark: SparkSession, lines_dir: str, path: str, checkpoint_path: str, groups: int = GROUPS,
                                max_files_per_trigger: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream from a folder of raw staff-line Parquet files into the history at ``path``.

    ``path`` and ``checkpoint_path`` belong together: batches are numbered by
    the checkpoint.  Without ``processing_time`` the query takes every file
    present and stops; with it, it looks for new ones at that interval.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["staff_months"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = cn.canonical_staff_months(conform(reader.parquet(lines_dir), "staff_months"))
    writer = lines.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        lambda batch, batch_id: upsert_lines(batch, batch_id, path, groups))
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()

"""Streaming upkeep of the absence fact table.

New absence lines arrive as Parquet files in a folder.  A Structured Streaming
query reads them with the declared raw schema and types them with the same column
expressions as the batch job; the stream itself keeps no state.  Each
micro-batch (``foreachBatch``) joins the static panel dimension, sums the days
per fact key and adds these sums to the stored rows of the months it touches.

A stop at any point loses and repeats nothing.  A batch never changes stored
files: it writes its months into a new folder and then appends one file to the
table's log, which names the folder that now holds each of these months.  Only
with that file does the batch count.  A replayed batch that is in the log is
skipped, and one that isn't starts again from the same stored months.  Folders
that the log no longer points to stay, so that running readers can finish; they
may be deleted when none is running.

Because the fact is a sum of cleaned line days, applying the lines in any
batches gives the table the batch job computes over the whole input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staffmetrics.params import AbsenceParams
from staffmetrics.plans import absence as ab
from staffmetrics.sources import canonical as cn
from staffmetrics.sources.sinks import materialize
from staffmetrics.sources.tables import RAW_SCHEMAS, conform
from staffmetrics.streaming.parts import part_folders, publish_parts

FACT_SCHEMA = ("employee_id string, period date, year int, country string, entity string, job string, "
               "reason_group string, reason_detail string, total_absence_days double")
FACT_COLUMNS = (*ab.FACT_KEYS, "total_absence_days")


def _read_months(spark: SparkSession, fact_path: str, folders: dict[str, str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], FACT_SCHEMA)
    paths = [f"{fact_path}/{folder}/month={month}" for month, folder in sorted(folders.items())]
    return spark.read.schema(FACT_SCHEMA).parquet(*paths).select(*FACT_COLUMNS)


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The maintained fact table with its published columns (empty before the first batch)."""
    return _read_months(spark, fact_path, part_folders(spark, fact_path)[1])


def batch_sums(canonical: DataFrame, dimension: DataFrame, params: AbsenceParams | None = None) -> DataFrame:
    """Fact rows of a set of canonical absence lines, before merging."""
    p = params or AbsenceParams()
    return ab.absence_fact(ab.absence_standardized(canonical, p), dimension, p)


def upsert_batch(delta: DataFrame, batch_id: int, fact_path: str) -> None:
    """Add one batch's fact sums to the stored fact table, unless the batch was applied before."""
    spark = delta.sparkSession
    last, folders = part_folders(spark, fact_path)
    if batch_id <= last:
        return
    delta = materialize(delta.select(*FACT_COLUMNS))
    month = F.date_format("period", "yyyy-MM-dd")
    months = sorted(r["month"] for r in delta.select(month.alias("month")).distinct().collect())
    if not months:
        return
    stored = _read_months(spark, fact_path, {m: folders[m] for m in months if m in folders})
    merged = stored.unionByName(delta).groupBy(*ab.FACT_KEYS).agg(F.sum("total_absence_days").alias("total_absence_days"))
    folder = f"batch-{batch_id}-{uuid.uuid4().hex}"
    # Rebalancing gives small months one file and splits large ones over several tasks.
    merged.withColumn("month", month).hint("rebalance", "month").write.partitionBy("month").parquet(f"{fact_path}/{folder}")
    publish_parts(spark, fact_path, batch_id, months, folder)


def start_absence_fact_stream(spark: SparkSession, lines_dir: str, dimension: DataFrame, fact_path: str,
                              checkpoint_path: str, params: AbsenceParams | None = None,
                              max_files_per_trigger: int | None = None, available_now: bool = True,
                              processing_time: str | None = None) -> StreamingQuery:
    """Start the stream from a folder of raw absence-line Parquet files into ``fact_path``.

    ``dimension`` is the static panel dimension (employee, month, country,
    entity, job); it is computed once, at the start.  ``fact_path`` and
    ``checkpoint_path`` belong together: batches are numbered by the checkpoint.
    With ``available_now`` the query processes every file present and stops;
    otherwise it polls every ``processing_time``.
    """
    p = params or AbsenceParams()
    panel = materialize(dimension)
    reader = spark.readStream.schema(RAW_SCHEMAS["absence_lines"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    canonical = cn.canonical_absence(conform(reader.parquet(lines_dir), "absence_lines"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch_sums(batch, panel, p), batch_id, fact_path)

    writer = (
        canonical.writeStream.outputMode("append").option("checkpointLocation", checkpoint_path).foreachBatch(apply)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()

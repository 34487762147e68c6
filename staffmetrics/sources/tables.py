"""Raw source tables: declared schemas and a checked reader.

The HR and finance extracts arrive as text-heavy tables.  Each one is read with
its declared schema: a required column missing from the files fails the read
with the full list of missing names, an optional one is filled with typed NULLs,
and only the declared columns are selected so the Parquet scan reads nothing
else (column pruning reaches the file reader).
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


S, L, D, I, DT = StringType(), LongType(), DoubleType(), IntegerType(), DateType()

RAW_SCHEMAS: dict[str, StructType] = {
    "staff_months": _schema(
        ("row_id", L), ("employee_id", S), ("period", DT), ("country", S), ("country_code", S),
        ("entity", S), ("job", S), ("age_range", S), ("gender", S), ("contract_type", S),
        ("hire_date", S), ("post_date", S),
    ),
    "absence_lines": _schema(
        ("row_id", L), ("source_file", S), ("employee_code", S), ("absence_date", S),
        ("absence_days", S), ("reason_detail", S), ("reason_group", S), ("company", S),
    ),
    "training_records": _schema(
        ("row_id", L), ("employee_code", S), ("total_training_hours", S), ("session_start_date", S),
        ("session_end_date", S), ("year", I), ("status", S), ("session_id", S), ("certifications", S),
    ),
    "quick_surveys": _schema(
        ("row_id", L), ("employee_ref", S), ("session_id", S), ("session_start_date", S),
        ("session_end_date", S), ("response_date", S), ("overall_score", D),
    ),
    "cold_surveys": _schema(
        ("row_id", L), ("employee_ref", S), ("session_id", S), ("session_start_date", S),
        ("session_end_date", S), ("response_date", S), ("status", S),
        ("answer_1", S), ("answer_2", S), ("answer_3", S),
    ),
    "appraisals": _schema(
        ("row_id", L), ("employee_ref", S), ("review_year", S), ("performance_score", D),
        ("job_title", S), ("country_code", S), ("legal_employer", S),
    ),
    "pay_grid": _schema(
        ("row_id", L), ("country", S), ("year", I), ("job", S), ("headcount", D),
        ("avg_fixed_salary", D), ("avg_variable_salary", D),
    ),
    "ledger": _schema(("scope", S), ("metric", S), ("year", I), ("value_raw", S)),
    "fte_grid": _schema(("scope", S), ("year", I), ("avg_fte", S)),
}

# Columns without which a table cannot be used; the others are optional and default to NULL.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "staff_months": ("row_id", "employee_id", "period"),
    "absence_lines": ("row_id", "employee_code", "absence_date", "absence_days"),
    "training_records": ("row_id", "employee_code", "total_training_hours"),
    "quick_surveys": ("row_id", "employee_ref", "overall_score"),
    "cold_surveys": ("row_id", "employee_ref"),
    "appraisals": ("row_id", "employee_ref", "review_year", "performance_score"),
    "pay_grid": ("row_id", "country", "year", "job", "headcount", "avg_fixed_salary", "avg_variable_salary"),
    "ledger": ("scope", "metric", "year", "value_raw"),
    "fte_grid": ("scope", "year", "avg_fte"),
}


FILE_LIST_SCHEMA = "path string, modified timestamp, length long, columns string"


class MissingColumnsError(ValueError):
    """A source table lacks required columns."""


def conform(df: DataFrame, name: str, schema: StructType | None = None,
            required: tuple[str, ...] | None = None) -> DataFrame:
    """Select the declared columns of ``name`` with their declared types.

    Raises MissingColumnsError listing every missing required column; absent
    optional columns become typed NULL.  Header names are compared trimmed.
    """
    schema = schema or RAW_SCHEMAS[name]
    required = REQUIRED_COLUMNS.get(name, ()) if required is None else required
    present = {c.strip(): c for c in df.columns}
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{name}: missing required column(s) {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f"`{present[f.name]}`").cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def _merged_columns(spark: SparkSession, *paths: str) -> StructType:
    """The columns of all Parquet files at these paths together; reads every footer."""
    return spark.read.option("mergeSchema", "true").parquet(*paths).schema


def listed_columns(spark: SparkSession, path: str, list_path: str) -> StructType:
    """The columns of all files of a table, from a stored list of files that is brought up to date.

    Only the footers of files that are new, or that have changed since, are read.
    Each update adds one file to the list, with the new files and their columns.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(
        path).select("path", F.col("modificationTime").alias("modified"), "length")
    try:
        known = spark.read.schema(FILE_LIST_SCHEMA).parquet(list_path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        known = spark.createDataFrame([], FILE_LIST_SCHEMA)
    columns = [StructType.fromJson(json.loads(r["columns"])) for r in known.select("columns").distinct().collect()]
    new = files.join(known, ["path", "modified", "length"], "left_anti").collect()
    if new:
        # At first everything is new, and the table's own path stands for all its files.
        found = _merged_columns(spark, *(r["path"] for r in new)) if columns else _merged_columns(spark, path)
        spark.createDataFrame([(*r, found.json()) for r in new], FILE_LIST_SCHEMA).coalesce(1).write.mode("append").parquet(list_path)
        columns.append(found)
    return StructType(list({f.name: f for schema in columns for f in schema.fields}.values()))


def read_table(spark: SparkSession, base_dir: str, name: str, lists_dir: str | None = None) -> DataFrame:
    """Read one raw table from ``<base_dir>/<name>.parquet`` conformed to its schema.

    Files of one table may differ in their optional columns, so the columns of
    all files count.  A file that has every declared column settles that alone.
    If the first one lacks some, the footers of all files are read, or with
    ``lists_dir``, a folder for lists of known files, those of new files only.
    """
    path = table_path(base_dir, name)
    columns = spark.read.parquet(path).schema
    if not set(RAW_SCHEMAS[name].names) <= {c.strip() for c in columns.names}:
        columns = listed_columns(spark, path, f"{lists_dir}/{name}") if lists_dir else _merged_columns(spark, path)
    return conform(spark.read.schema(columns).parquet(path), name)


@dataclass
class SourceTables:
    """The nine raw inputs of one delivery, read lazily and at most once per instance."""

    spark: SparkSession
    base_dir: str
    lists_dir: str | None = None
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name, self.lists_dir)
        return self._cache[name]

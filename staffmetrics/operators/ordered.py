"""Row-order-dependent selections: first/last row per key, latest period rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffmetrics.sources.sinks import materialize


def dedupe_ordered(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first by ``order``.

    ``row_number() == 1`` lets Spark plan a partial group limit before the
    shuffle, so duplicates are dropped map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def _dealt(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` dealt by key before anything is sorted.

    To drop repeats map-side, Spark sorts each part of the input whole, which
    takes gigabytes in one task where files compress well, and pays only if
    many rows go.
    """
    return df.repartition(*keys)


def first_by_row(df: DataFrame, keys: Sequence[str], row_col: str = "row_id", deal_by: Sequence[str] | None = None) -> DataFrame:
    """First delivered row per key (smallest row id), for tables in which few keys repeat.

    ``deal_by`` names those of the keys that later windows and joins are by, so that they find the rows in place.
    """
    return dedupe_ordered(_dealt(df, deal_by or keys), keys, [F.col(row_col).asc()])


def last_by_row(df: DataFrame, keys: Sequence[str], row_col: str = "row_id", deal_by: Sequence[str] | None = None) -> DataFrame:
    """Last delivered row per key (largest row id), otherwise as ``first_by_row``."""
    return dedupe_ordered(_dealt(df, deal_by or keys), keys, [F.col(row_col).desc()])


def latest_rows(df: DataFrame, time_col: str) -> DataFrame:
    """Rows whose ``time_col`` equals the table-wide maximum.

    The maximum is a one-row aggregate (partial then final), joined back as a
    broadcast semi join, so no large side is shuffled.
    """
    latest = df.agg(F.max(time_col).alias("_latest"))
    return df.join(F.broadcast(latest), F.col(time_col) == F.col("_latest"), "left_semi")


def latest_rows_with_data(df: DataFrame, time_col: str, value_col: str) -> DataFrame:
    """Rows of the latest period having a non-NULL ``value_col``, else of the latest period."""
    latest = df.agg(
        F.coalesce(F.max(F.when(F.col(value_col).isNotNull(), F.col(time_col))), F.max(time_col)).alias("_latest")
    )
    return df.join(F.broadcast(latest), F.col(time_col) == F.col("_latest"), "left_semi")


def ranked(df: DataFrame, *order: Column) -> DataFrame:
    """Add ``rank``, 1 to the number of rows in ``order``, without sorting the table in one task.

    Rows are dealt out by range and written; each range is then numbered from
    where the one before ends.
    """
    dealt = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")
    own = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return dealt.withColumn("_own", own).join(F.broadcast(sizes.select("_range", before.alias("_before"))), "_range").withColumn(
        "rank", F.col("_before") + F.col("_own")).drop("_range", "_own", "_before")

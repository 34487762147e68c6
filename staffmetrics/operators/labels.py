"""Work on labels that repeat: once per distinct label instead of once per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffmetrics.functions.columns import normalize_text
from staffmetrics.sources.sinks import materialize


def with_normalized(df: DataFrame, label: str, out: str) -> DataFrame:
    """Add ``out``, the normalised text of ``label``, from a dictionary of the distinct labels.

    The dictionary is written first, so that Spark knows its size: it is sent to
    all tasks where it is small, and the rows aren't shuffled by labels of which
    one may dominate.
    """
    dictionary = materialize(df.where(F.col(label).isNotNull()).select(F.col(label).alias("_label")).distinct().select(
        "_label", normalize_text("_label").alias(out)))
    return df.join(dictionary, F.col(label) == F.col("_label"), "left").drop("_label").withColumn(
        out, F.coalesce(out, F.lit("")))

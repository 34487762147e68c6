"""Distinct counts that can be merged.

Members (employees, say) are numbered.  A cell, the finest group that counts are
wanted for, keeps its members as bits: one row per 64 numbers with a member,
whose bits say which.  The members of any larger group are the bitwise or of its
cells' rows, so every count comes from the same small table and stays exact.
Members that tend to share cells should have numbers near each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffmetrics.operators.ordered import ranked

WORD, BITS = "member_word", "member_bits"


def numbered(members: DataFrame, *order: Column) -> DataFrame:
    """Add ``number``, from 0 in the given order, to a table with one row per member."""
    return ranked(members, *order).withColumn("number", F.col("rank") - 1).drop("rank")


def cells(rows: DataFrame, keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Cells of ``rows``, which have their members' ``number``: keys, sums and members."""
    bit = F.expr("shiftleft(1L, cast(number % 64 as int))")
    return rows.groupBy(*keys, F.floor(F.col("number") / 64).cast("long").alias(WORD)).agg(
        *(F.sum(s).alias(s) for s in sums), F.bit_or(bit).alias(BITS))


def merged(table: DataFrame, keys: Sequence[str], sums: Sequence[str], count: str) -> DataFrame:
    """Sums and the number of distinct members, named ``count``, per group of cells."""
    words = table.groupBy(*keys, WORD).agg(*(F.sum(s).alias(s) for s in sums), F.bit_or(BITS).alias(BITS))
    return words.groupBy(*keys).agg(*(F.sum(s).alias(s) for s in sums), F.sum(F.bit_count(BITS)).cast("long").alias(count))

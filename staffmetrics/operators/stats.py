"""Table-wide statistics returned as one-row DataFrames.

Statistics are never collected to the driver: each is a one-row DataFrame that
callers cross-join (broadcast) onto the rows that use it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: The largest size of a sketch that Spark offers, and the usual error of its ranks.
SKETCH_SIZE = 65535
SKETCH_ERROR = 2.296 / SKETCH_SIZE ** 0.9021


def quantile_sketches(df: DataFrame, value_col: str, keys: Sequence[str]) -> DataFrame:
    """Per group what ``exact_quantiles`` needs to know of a column: keys, n, mn, mx, sketch.

    Groups can be added later, and any of them merged, without the rows.  NULLs and NaNs are ignored.
    """
    x = F.col(value_col).cast("double")
    return df.where(x.isNotNull() & ~F.isnan(x)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min(x).alias("mn"), F.max(x).alias("mx"),
        F.kll_sketch_agg_double(x, SKETCH_SIZE).alias("sketch"))


def merged_quantiles(sketches: DataFrame, probs: Sequence[float]) -> DataFrame:
    """One row for all groups: n, mn, mx and b, the approximate quantiles (NULL without any value)."""
    all_groups = sketches.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.min("mn").alias("mn"), F.max("mx").alias("mx"),
                              F.kll_merge_agg_double("sketch").alias("_all"))
    # An empty sketch has no quantiles to ask for.
    return all_groups.select("n", "mn", "mx", F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double(
        "_all", F.array(*(F.lit(float(q)) for q in probs)))).alias("b"))


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float], out_cols: Sequence[str],
                    accuracy: int = 100000, sketches: DataFrame | None = None) -> DataFrame:
    """Linear-interpolated quantiles (as ``percentile``) of a continuous column, one row.

    Spark's exact ``percentile`` keeps a map of every distinct value in one
    final task, which does not scale for a continuous score over billions of
    rows.  Here one ``percentile_approx`` sketch brackets every wanted rank,
    one pass counts the rows below each bracket, and only the rows inside a
    bracket (about 6/accuracy of the data per quantile) are ranked exactly, in
    a window partitioned by quantile.  When a bracket misses its ranks, which
    only happens for inputs smaller than ``accuracy`` rows, the whole (small)
    column is ranked for that quantile instead, so the answer is always exact.
    All quantiles share the same three passes.  NULLs and NaNs are ignored; the
    results are NULL for an empty column.  With the column's stored
    ``quantile_sketches`` the brackets come from them, and one pass is saved.
    """
    probs = [float(q) for q in probs]
    eps = 3.0 / accuracy if sketches is None else 3.0 * SKETCH_ERROR
    spark = df.sparkSession
    x = df.select(F.col(value_col).cast("double").alias("x")).filter(F.col("x").isNotNull() & ~F.isnan("x"))
    edges = [e for q in probs for e in (max(q - eps, 0.0), min(q + eps, 1.0))]
    sketch = x.agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("mn"), F.max("x").alias("mx"),
        F.percentile_approx("x", edges, accuracy).alias("b"),
    ) if sketches is None else merged_quantiles(sketches, edges)
    wanted = spark.createDataFrame([(i, q) for i, q in enumerate(probs)], "i int, q double")
    pos = F.col("q") * (F.col("n") - 1)
    s1 = wanted.crossJoin(sketch).select(
        "i", "mn", "mx",
        F.element_at("b", 2 * F.col("i") + 1).alias("b_lo"),
        F.element_at("b", 2 * F.col("i") + 2).alias("b_hi"),
        F.floor(pos).cast("long").alias("k_lo"),
        F.ceil(pos).cast("long").alias("k_hi"),
        (pos - F.floor(pos)).alias("frac"),
    )
    # One pass: rows below and up to each bracket (a handful of quantiles, broadcast).
    s2 = (
        x.crossJoin(F.broadcast(s1))
        .groupBy("i", "mn", "mx", "b_lo", "b_hi", "k_lo", "k_hi", "frac")
        .agg(
            F.count_if(F.col("x") < F.col("b_lo")).alias("below"),
            F.count_if(F.col("x") <= F.col("b_hi")).alias("upto"),
        )
    )
    ok = (F.col("below") <= F.col("k_lo")) & (F.col("upto") > F.col("k_hi"))
    s2 = s2.select(
        "i", "k_lo", "k_hi", "frac",
        F.when(ok, F.col("b_lo")).otherwise(F.col("mn")).alias("lo"),
        F.when(ok, F.col("b_hi")).otherwise(F.col("mx")).alias("hi"),
        F.when(ok, F.col("below")).otherwise(F.lit(0)).alias("base"),
    )
    cand = (
        x.crossJoin(F.broadcast(s2))
        .filter((F.col("x") >= F.col("lo")) & (F.col("x") <= F.col("hi")))
        .groupBy("i", "x", "k_lo", "k_hi", "frac", "base")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    w = Window.partitionBy("i").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    ranked = cand.withColumn("cum", F.sum("c").over(w) + F.col("base"))
    picked = ranked.groupBy("i").agg(
        F.min(F.when(F.col("cum") > F.col("k_lo"), F.col("x"))).alias("v_lo"),
        F.min(F.when(F.col("cum") > F.col("k_hi"), F.col("x"))).alias("v_hi"),
        F.first("frac").alias("frac"),
    ).select("i", (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("v"))
    return wanted.join(picked, "i", "left").agg(
        *[F.max(F.when(F.col("i") == j, F.col("v"))).alias(o) for j, o in enumerate(out_cols)]
    )


def exact_quantile(df: DataFrame, value_col: str, prob: float, out_col: str,
                   accuracy: int = 100000) -> DataFrame:
    """One exact interpolated quantile; see ``exact_quantiles``."""
    return exact_quantiles(df, value_col, [prob], [out_col], accuracy)


def discrete_quantiles(df: DataFrame, value_col: str, probs: Sequence[float], out_cols: Sequence[str],
                       group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact interpolated quantiles of a column with few distinct values.

    ``percentile`` aggregates a value -> count map per group (partial
    aggregation map-side), so its cost follows the number of distinct values,
    which is small for day counts, hours, review scores and role averages.
    """
    aggs = [F.percentile(F.col(value_col).cast("double"), p).alias(o) for p, o in zip(probs, out_cols)]
    if group_cols:
        return df.groupBy(*group_cols).agg(*aggs)
    return df.agg(*aggs)


def fallback_positive(c: str | Column, fallback: float = 1.0) -> Column:
    """A scale factor: the value, or ``fallback`` when it is NULL or <= 0."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x.isNull() | (x <= 0), F.lit(fallback)).otherwise(x)


def equal_width_histogram(df: DataFrame, value_col: str, bins: int = 10) -> DataFrame:
    """Equal-width, right-closed histogram from min to max, empty bins kept.

    The first edge is lowered by 0.1% of the range so the minimum falls in bin
    1; a constant column is widened by 0.1% of its magnitude each way (0.001
    when it is 0).  Returns (bin, lower, upper, count) for bins 1..``bins``.
    """
    x = df.select(F.col(value_col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    rng = x.agg(F.min("x").alias("mn"), F.max("x").alias("mx"))
    flat = F.col("mn") == F.col("mx")
    lo = F.when(flat, F.when(F.col("mn") == 0, F.lit(-0.001)).otherwise(F.col("mn") - F.abs(F.col("mn")) * 0.001)) \
        .otherwise(F.col("mn"))
    hi = F.when(flat, F.when(F.col("mx") == 0, F.lit(0.001)).otherwise(F.col("mx") + F.abs(F.col("mx")) * 0.001)) \
        .otherwise(F.col("mx"))
    edges = rng.select(lo.alias("lo"), hi.alias("hi"), flat.alias("flat"))
    edges = edges.select("lo", "hi", "flat", ((F.col("hi") - F.col("lo")) / bins).alias("step"))

    def edge(k: Column) -> Column:
        plain = F.when(k == bins, F.col("hi")).otherwise(F.col("lo") + k * F.col("step"))
        lowered = F.col("lo") - (F.col("hi") - F.col("lo")) * 0.001
        return F.when((k == 0) & ~F.col("flat"), lowered).otherwise(plain)

    frame = edges.crossJoin(F.broadcast(df.sparkSession.range(1, bins + 1).withColumnRenamed("id", "bin")))
    frame = frame.select(
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin") - 1).alias("lower"),
        edge(F.col("bin")).alias("upper"),
        "lo", "step", "hi",
    )
    inner = sum(
        (F.when(F.col("x") > F.col("lo") + F.lit(k) * F.col("step"), F.lit(1)).otherwise(F.lit(0))
         for k in range(1, bins)),
        F.lit(1),
    )
    counts = (
        x.crossJoin(F.broadcast(edges))
        .select(inner.cast("int").alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return (
        frame.join(counts, "bin", "left")
        .select("bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count"))
    )


def value_shares(df: DataFrame, col: str, count_col: str = "lines") -> DataFrame:
    """Count and share of rows per value of ``col``, NULL as its own value."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        col, count_col, (F.col(count_col) / F.col("_total")).alias("share")
    )


def rank_cutoff(df: DataFrame, value_col: str, group_col: str, fraction: float,
                accuracy: int = 100000) -> DataFrame:
    """Per group, the value of rank ``k = round(fraction * n)`` in ascending order.

    Returns (group, n, k, cutoff): with distinct values, exactly the ``k``
    lowest rows of a group satisfy ``value <= cutoff`` (none when k is 0).  As
    in ``exact_quantile``, a sketch brackets the rank and only the rows inside
    the bracket are ranked, so no task holds a whole group unless the group is
    smaller than the sketch resolution.
    """
    eps = 3.0 / accuracy
    x = df.select(F.col(group_col).alias("g"), F.col(value_col).alias("x")).filter(F.col("x").isNotNull())
    s1 = x.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("x").alias("mn"),
        F.max("x").alias("mx"),
        F.percentile_approx("x", [max(fraction - eps, 0.0), min(fraction + eps, 1.0)], accuracy).alias("b"),
    ).select(
        "g", "n", "mn", "mx", F.col("b")[0].alias("b_lo"), F.col("b")[1].alias("b_hi"),
        F.round(F.lit(fraction) * F.col("n")).cast("long").alias("k"),
    )
    s2 = (
        x.join(F.broadcast(s1), "g")
        .groupBy("g", "n", "k", "mn", "mx", "b_lo", "b_hi")
        .agg(F.count_if(F.col("x") < F.col("b_lo")).alias("below"),
             F.count_if(F.col("x") <= F.col("b_hi")).alias("upto"))
    )
    ok = (F.col("below") < F.col("k")) & (F.col("upto") >= F.col("k"))
    s2 = s2.select(
        "g", "n", "k",
        F.when(ok, F.col("b_lo")).otherwise(F.col("mn")).alias("lo"),
        F.when(ok, F.col("b_hi")).otherwise(F.col("mx")).alias("hi"),
        F.when(ok, F.col("below")).otherwise(F.lit(0)).alias("base"),
    )
    cand = x.join(F.broadcast(s2), "g").filter((F.col("x") >= F.col("lo")) & (F.col("x") <= F.col("hi")))
    ranked = cand.withColumn("_rank", F.row_number().over(Window.partitionBy("g").orderBy("x")) + F.col("base"))
    picked = ranked.filter(F.col("_rank") == F.col("k")).select("g", F.col("x").alias("cutoff"))
    return s2.select("g", "n", "k").join(picked, "g", "left").withColumnRenamed("g", group_col)


def column_medians(df: DataFrame, cols: Sequence[str], prefix: str = "_m_") -> DataFrame:
    """One row: the interpolated median of each column, all in one aggregation pass.

    For columns with few distinct values (counts, hours, scores, clipped
    transforms of them), as ``discrete_quantiles``.
    """
    return df.agg(*[F.percentile(F.col(c).cast("double"), 0.5).alias(f"{prefix}{c}") for c in cols])

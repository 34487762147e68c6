"""Even shards that keep equal texts together.

Texts are grouped by hash into a fixed number of atomic groups, in hash order,
so equal texts share a group and what is searched stays small at any scale.
Groups larger than a fair share get a shard of their own.  The others stay in
order and are cut into contiguous shards: a binary search finds the smallest
capacity at which filling shards one after the other needs no more than there
are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffmetrics.llm.storage import stored

GROUPS = 2**14
PARTS = 1024
ROW_BYTES = 16


def _fill(c: Column, fill: Column, used: Column, x: Column) -> Column:
    """One step of filling shards of capacity ``c``."""
    over = fill + x > c
    return F.struct(F.when(over, x).otherwise(fill + x).alias("fill"), F.when(over, used + 1).otherwise(used).alias("used"))


def contiguous_shards(groups: DataFrame, shards: int) -> DataFrame:
    """Assign groups to shards 0 to ``shards`` - 1: group, shard.

    ``groups`` has distinct ``group`` numbers and their positive ``size``; it is
    small, as its rows are put into one array.
    """
    long = lambda x: F.lit(x).cast("long")
    # The one row is written after each step, or Spark would repeat a step for every element of the next.
    listed = stored(groups.groupBy().agg(F.array_sort(F.collect_list(F.struct("group", "size"))).alias("all")))
    # Take out the largest group for as long as it exceeds a fair share of what is left.
    largest = F.slice(F.sort_array(F.transform("all", lambda x: F.struct(x["size"], x["group"])), asc=False), 1, shards - 1)
    total = F.aggregate("all", long(0), lambda a, x: a + x["size"])
    alone = F.aggregate(largest, F.struct(total.alias("rest"), long(0).alias("n"), F.lit(True).alias("more")), lambda a, x: F.when(
        a["more"] & (x["size"] * (shards - a["n"]) > a["rest"]),
        F.struct((a["rest"] - x["size"]).alias("rest"), (a["n"] + 1).alias("n"), F.lit(True).alias("more"))).otherwise(
        F.struct(a["rest"].alias("rest"), a["n"].alias("n"), F.lit(False).alias("more"))))
    found = stored(listed.where(F.size("all") > 0).select("all", largest.alias("largest"), alone.alias("alone")))
    found = stored(found.withColumn(
        "single", F.transform(F.slice("largest", 1, F.col("alone.n").cast("int")), lambda x: x["group"])))
    found = found.select(
        "single", F.col("alone.rest").alias("rest"), (shards - F.col("alone.n")).alias("left"),
        F.filter("all", lambda x: ~F.array_contains("single", x["group"])).alias("others"))
    found = stored(found.withColumn("sizes", F.transform("others", lambda x: x["size"])))
    used = lambda c: F.aggregate("sizes", F.struct(long(0).alias("fill"), long(1).alias("used")),
                                 lambda a, x: _fill(c, a["fill"], a["used"], x))["used"]
    most = F.coalesce(F.array_max("sizes"), long(0))
    low = F.greatest(most, F.ceil(F.col("rest") / F.col("left")))

    def halve(r: Column, _: Column) -> Column:
        middle = F.floor((r["low"] + r["high"]) / 2)
        return F.when(r["low"] >= r["high"], r).when(
            used(middle) <= F.col("left"), F.struct(r["low"].alias("low"), middle.alias("high"))).otherwise(
            F.struct((middle + 1).alias("low"), r["high"].alias("high")))

    searched = F.aggregate(F.sequence(F.lit(1), F.lit(63)), F.struct(low.alias("low"), (low + most).alias("high")), halve)
    found = stored(found.withColumn("capacity", searched["high"]))

    def cut(a: Column, x: Column) -> Column:
        # A new shard begins when the group doesn't fit, or when there are shards for all groups that are left.
        opened = F.size(a["starts"])
        new = (a["fill"] + x > F.col("capacity")) | (F.size("sizes") - a["at"] <= F.col("left") - opened)
        new = new & (a["at"] > 0)
        return F.struct((a["at"] + 1).alias("at"), F.when(new, x).otherwise(a["fill"] + x).alias("fill"), F.when(
            new, F.concat(a["starts"], F.array(a["at"]))).otherwise(a["starts"]).alias("starts"))

    starts = F.aggregate("sizes", F.struct(F.lit(0).alias("at"), long(0).alias("fill"), F.array(F.lit(0)).alias("starts")), cut)
    found = stored(found.withColumn("starts", starts["starts"]))
    kept = found.select(F.col("left").alias("left"), "starts", F.posexplode("others")).select(
        F.col("col.group").alias("group"),
        (F.size(F.filter("starts", lambda s: s <= F.col("pos"))) - 1).alias("shard"))
    single = found.select("left", F.posexplode("single")).select(
        F.col("col").alias("group"), (F.col("left") + F.col("pos")).cast("int").alias("shard"))
    return kept.union(single)


def even_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Put doc_id and text into shards of near equal bytes, one row per input row.

    Returns doc_id, size (UTF-8 bytes of the text and ``ROW_BYTES`` more),
    text_crc32, shard, and slot, the row's place in its shard without gaps.  A
    null text counts as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(GROUPS)).alias("group"), F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part")))
    places = stored(contiguous_shards(rows.groupBy("group").agg(F.sum("size").alias("size")), shards))
    dealt = stored(rows.join(F.broadcast(places), "group").drop("group"))
    # Numbering goes by parts of a shard, so that no task has to hold a whole shard.
    parts = dealt.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    in_part = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")) - 1
    return dealt.withColumn("in_part", in_part).join(parts.select("shard", "part", before.alias("before")), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("in_part")).alias("slot"))

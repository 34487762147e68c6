"""Mixing sources to target weights, by fixed-length blocks of words.

The texts of a source, one after the other, are cut into blocks of equally many
words.  A source's target gives it a number of slots in the mixture.  The slots
are thrown over the output shards at random, so a shard's counts of sources are
multinomial draws whose totals meet the targets.  A source's n-th slot takes the
n-th block in a pseudorandom order of its blocks, and starts over when all have
been used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffmetrics.llm.storage import stored

WEIGHTS = (1, 2, 3)
#: No source, and so no text, is repeated more often than this.
MOST_REPEATS = 3
BLOCK_WORDS = 64
SLOTS_PER_SHARD = 2**20
#: Long runs of numbers are dealt in pieces of this size, and totals are taken over so many parts of a source.
RUN, PARTS = 2**14, 1024
SEED = 11

BLANKS = r"\x20\x09-\x0D"


def word_count(text: str | Column) -> Column:
    """Words between ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BLANKS}]++")), F.lit(0)).cast("long")


def source_plan(sizes: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per source: number, source, source_size, target, blocks, slots, and the number of output shards.

    Sources in code point order, null last, weigh ``WEIGHTS`` in turn and share
    all words by weight.  A target stops at ``MOST_REPEATS`` times the source's
    size and the excess goes to the others by weight.  So targets are the lower of
    that limit and a common share per weight.  Taking the sources in the order in
    which they fill up, each number of full sources gives a share that would use
    up all words, and the highest of these is the common one.
    """
    by_name, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    full_first = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    number = F.row_number().over(by_name)
    listed = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        number.alias("number"), "source", "source_size", (MOST_REPEATS * F.col("source_size")).alias("most"),
        F.element_at(F.array(*map(F.lit, WEIGHTS)), (number - 1) % len(WEIGHTS) + 1).alias("weight"))
    rest = lambda total, part: F.sum(total).over(everything) - F.coalesce(F.sum(part).over(before), F.lit(0))
    shares = listed.withColumn("share", rest("source_size", "most") / rest("weight", "weight"))
    target = F.least(F.col("most").cast("double"), F.max("share").over(everything) * F.col("weight"))
    size, blocks = F.col("source_size"), F.ceil(F.col("source_size") / block_words)
    rounds = F.floor(F.col("target") / size)
    slots = F.when(size > 0, F.least(MOST_REPEATS * F.col("blocks"), rounds * F.col("blocks") + F.round(
        (F.col("target") / size - rounds) * F.col("blocks")).cast("long"))).otherwise(0)
    return shares.select("number", "source", "source_size", target.alias("target"), blocks.alias("blocks")).withColumn(
        "slots", slots).withColumn("shards", F.ceil(F.sum("slots").over(everything) / SLOTS_PER_SHARD))


def _numbered(df: DataFrame, count: str, name: str) -> DataFrame:
    """Each row ``count`` times, numbered from 0 in ``name``; a large count is spread over many tasks."""
    runs = df.where(F.col(count) > 0).withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col(count) - 1) / RUN))))
    first = F.col("run") * RUN
    return runs.repartition("number", "run").withColumn(
        name, F.explode(F.sequence(first, F.least(first + RUN, F.col(count)) - 1))).drop("run")


def _offsets(df: DataFrame, value: Column) -> DataFrame:
    """The running total of ``value`` before each part of a source, from the parts' own totals."""
    total = Window.partitionBy("number").orderBy("part")
    parts = df.groupBy("number", "part").agg(F.sum(value).alias("own"))
    return parts.select("number", "part", (F.sum("own").over(total) - F.col("own")).alias("offset"))


def mixture(plan: DataFrame) -> DataFrame:
    """The blocks of the mixture: shard, number (of the source), slot, block."""
    slots = _numbered(plan.select("number", "blocks", "slots", "shards"), "slots", "slot").select(
        "number", "slot", F.pmod(F.xxhash64(F.lit(SEED), "number", "slot"), F.col("shards")).alias("shard"),
        (F.col("slot") % F.col("blocks")).alias("index"))
    # The permutation: a block's index is its place in the order of the blocks' hashes.
    key = F.xxhash64(F.lit(SEED + 1), "number", "block")
    blocks = stored(_numbered(plan.select("number", "blocks"), "blocks", "block").select(
        "number", "block", key.alias("key"), F.floor(F.shiftrightunsigned(key, 54)).alias("part")))
    place = F.row_number().over(Window.partitionBy("number", "part").orderBy("key", "block")) - 1
    permuted = blocks.withColumn("place", place).join(_offsets(blocks, F.lit(1)), ["number", "part"]).select(
        "number", "block", (F.col("offset") + F.col("place")).alias("index"))
    # Spark takes the slots to be as few as the sources they are made of, and would send all of them to every task.
    return slots.join(permuted.hint("merge"), ["number", "index"]).select("shard", "number", "slot", "block")


def taken_pieces(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """What the mixture takes of each text: one row per text and block, and one for a text without words.

    Columns: row (unique per text within its source), doc_id, content (hash of
    the text), size, source_size, target, first and last word of the piece
    (``last`` exclusive), times.
    """
    part = F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), F.lit(PARTS))
    sizes = stored(docs.select("doc_id", "source", word_count("text").alias("size"), F.xxhash64("text").alias("content")))
    plan = stored(source_plan(sizes, block_words))
    rows = stored(sizes.join(plan, sizes["source"].eqNullSafe(plan["source"])).select(
        "doc_id", "content", "size", "number", "source_size", "target", part.alias("part")))
    in_part = Window.partitionBy("number", "part").orderBy("doc_id", "size", "content")
    placed = rows.select(
        "*", F.struct("part", F.row_number().over(in_part).alias("n")).alias("row"),
        (F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")).alias("before")).join(
        _offsets(rows, F.col("size")), ["number", "part"]).withColumn("start", F.col("offset") + F.col("before"))
    end = F.col("start") + F.col("size")
    covered = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words)))
    at = F.col("block") * block_words
    pieces = placed.withColumn("block", F.explode_outer(covered)).select(
        "number", "row", "doc_id", "content", "size", "source_size", "target", "block",
        (F.greatest("start", at) - F.col("start")).alias("first"), (F.least(end, at + block_words) - F.col("start")).alias("last"))
    times = mixture(plan).groupBy("number", "block").agg(F.count("*").alias("times"))
    return pieces.join(times, ["number", "block"], "left").withColumn("times", F.coalesce("times", F.lit(0)))


def taken_words(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Mix doc_id, source, text: doc_id, size, source_size, target, taken, one row per input row.

    ``taken`` counts the words that the mixture takes of a text, repeats
    included.  Null and empty texts have none; a null source is a source.
    """
    words = (F.coalesce(F.col("last") - F.col("first"), F.lit(0)) * F.col("times"))
    return taken_pieces(docs, block_words).groupBy("number", "row", "doc_id", "size", "source_size", "target").agg(
        F.sum(words).alias("taken")).select("doc_id", "size", "source_size", "target", "taken")


def mixed_texts(docs: DataFrame, block_words: int = 512) -> DataFrame:
    """``docs`` as the mixture takes them: each text has its taken words, in order, once per repeat.

    Texts of which nothing is taken go.  Rows that repeat both doc_id and text
    become one, also where doc_id is null.  Other columns stay.
    """
    part = F.struct("first", "last", "times")
    pieces = taken_pieces(docs, block_words).where("times > 0 and last > first").groupBy("doc_id", "content").agg(
        F.array_sort(F.collect_list(part)).alias("parts"), F.max("times").alias("most"),
        F.sum(F.col("last") - F.col("first")).alias("covered"), F.min("times").alias("least"), F.max("size").alias("size"))
    words = F.regexp_extract_all("text", F.lit(f"[^{BLANKS}]++[{BLANKS}]*+"), F.lit(0))
    one = lambda n: F.array_join(F.transform(F.filter("parts", lambda p: p["times"] >= n), lambda p: F.array_join(
        F.slice("words", (p["first"] + 1).cast("int"), (p["last"] - p["first"]).cast("int")), "")), "")
    whole = (F.col("covered") == F.col("size")) & (F.col("least") == F.col("most"))
    columns = docs.columns
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("content"), "text").dropDuplicates(
        ["doc_id", "content"])
    pieces = pieces.withColumnRenamed("doc_id", "piece_id").withColumnRenamed("content", "piece_content")
    same = F.col("doc_id").eqNullSafe(F.col("piece_id")) & (F.col("content") == F.col("piece_content"))
    joined = rows.join(pieces, same).withColumn("words", F.when(~whole, words))
    text = F.array_join(F.transform(F.sequence(F.lit(1).cast("long"), "most"), lambda n: F.when(
        whole, F.col("text")).otherwise(one(n))), "\n")
    return joined.select(*(text.alias("text") if c == "text" else F.col(f"doc.`{c}`") for c in columns))

"""From raw documents to token ids, in five stages.

Each stage takes the session, the documents so far and the folder of tables, and
returns a DataFrame.  ``run`` writes each result before the next stage reads it,
so a lost executor never costs more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffmetrics.llm import decontamination, language, mixing, queries, simhash, token_store
from staffmetrics.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language the classifier recognises; ``lang`` stays as delivered."""
    found = docs.select(F.struct("*").alias("doc"), language.train(docs).column("text").alias("found"))
    return found.where("not found.rejected").select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    groups = stored(simhash.near_duplicates(docs).where("doc_id <> component_id").select("doc_id"))
    return docs.join(groups, "doc_id", "left_anti")


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages they share with benchmark items."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.cleaned(docs, items).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often, and with as many of their words, as the sources' target weights ask for."""
    return mixing.mixed_texts(docs).withColumn("n_chars", F.length("text").cast("long"))


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in binary shards, read back by key."""
    return token_store.token_ids(spark, docs, queries.tokenizer_path())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", remove_benchmark_passages),
    ("source mix", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

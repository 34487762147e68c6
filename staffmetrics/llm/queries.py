"""The corpus jobs over a folder of tables: each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffmetrics.llm import (decontamination, language, lexical_search, licenses, mixing, personal_data, quality, sharding,
                              simhash, spelling, token_store, vector_search, warc)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents in binary shards: where each document's ids stand, how many, and their checksum."""
    return token_store.token_ids(spark, _table(spark, folder, "documents"), tokenizer_path())


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states, for filtering by terms of use."""
    return licenses.licences(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages as WARC records, read back from their archives."""
    return warc.archive_pages(spark, _table(spark, folder, "pages"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture with fixed source weights takes."""
    return mixing.taken_words(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model trained on the labelled ones outside the held-out quarter."""
    return language.predicted_languages(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best partners by inner product of every hundredth embedding."""
    return vector_search.nearest_vectors(_table(spark, folder, "embeddings"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages that documents repeat."""
    return decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in each document."""
    return personal_data.personal_data(_table(spark, folder, "documents"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same text."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in forty shards of near equal bytes, equal texts together."""
    return sharding.even_shards(_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' words with the frequent word that each is probably a misspelling or variant of."""
    return spelling.spelling_variants(_table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return lexical_search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document's text is, by a model trained on the labelled ones outside the held-out quarter."""
    return quality.scored_texts(_table(spark, folder, "documents"), _table(spark, folder, "labels"))

"""The corpus operators applied to whole tables: each function takes a session and a folder of tables.

The folder holds ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as Parquet. Tokenizer files
are looked up in the folder that the environment variable TOKENIZER_DIR names, unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardwise.llm import bpe, centroids, decontaminate, language, neardup, packing, quality, search, secrets, sharding, toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return decontaminate.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return quality.held_out_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.held_out_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.secret_report(table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as packed rows of token ids."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document."""
    return sharding.shard_report(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return search.search_every(table(spark, folder, "embeddings"))


def document_encodings(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return bpe.encoding_digests(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return neardup.near_duplicates(table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector, out of sixteen."""
    return centroids.cluster_vectors(table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document."""
    return language.held_out_languages(table(spark, folder, "documents"))

"""The text and embedding operators, each applied to its whole table.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the tables
as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daycast.llm import cap_filters, decontamination, language_model, packing, pii, quality, secrets, set_join, sharding, token_counts, toxicity
from daycast.sources.tables import read_table


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, for removal before training."""
    return secrets.secret_report(read_table(spark, data_dir, "documents"))


def mixed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen training shards that each hold the mixture of sources of all documents."""
    return sharding.document_shards(read_table(spark, data_dir, "documents"))


def section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training tokens of every document and of each of its paragraphs."""
    return token_counts.document_tokens(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the evaluation benchmark, with the items."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document and the words beside it that reveal it."""
    return pii.personal_data_report(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training sequences of at most 2048 tokens, as few as possible."""
    return packing.packed_documents(read_table(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label that are nearly the same."""
    return cap_filters.near_duplicates(read_table(spark, data_dir, "embeddings"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    return toxicity.toxicity_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their word shingles, of which training keeps one."""
    return set_join.similar_documents(read_table(spark, data_dir, "documents"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a language model of the corpus finds every document, to spot text unlike the rest."""
    return language_model.language_report(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are prose like others of their language, and the counts that junk gives itself away by."""
    return quality.quality_report(read_table(spark, data_dir, "documents"))

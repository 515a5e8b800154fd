"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before it kept, as a Parquet table,
and all but the last return documents with the same columns. Tables that a stage
needs beside them are read from the data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.llm import decontamination, packing, pii, set_join, toxicity
from daycast.session import new_job_dir
from daycast.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the toxicity network rejects."""
    weights = toxicity.learn(docs.where(~toxicity.held_out()), read_table(spark, sf_dir, "labels"))
    return toxicity.score_texts(docs, weights, "_toxicity").where("_toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones: that with the smallest id. Rows that repeat both id and text count once."""
    groups = set_join.similar_documents(docs)
    kept = docs.join(groups.where("component_id != doc_id").select("doc_id").distinct(), "doc_id", "left_anti")
    repeated = kept.groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_anti")
    return once.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold passages of the evaluation benchmark."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and the words that reveal it; other documents stay as they are."""
    found = pii.find_personal_data(docs).where(F.size("spans") > 0).distinct()
    marked = docs.withColumn("body", F.xxhash64("text")).join(found, ["doc_id", "body"], "left")
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(pii.sanitised("text", "spans"))
    return marked.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in as few sequences of at most 2048 tokens as possible; each row holds a piece of one with its ids."""
    return packing.packed_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; results are kept in the shared folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_job_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

"""Load the headed CSV files of a folder into a stored observation table, each file once.

Every load writes the observations and the unreadable lines of its files to a
folder of its own and only then records the files in a committed table. Readers
and later loads go by that record: after a stop before it, the files count as not
loaded, and what lies in the unrecorded folder is never read. One load may run at
a time.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from daycast.sources import landed_csv
from daycast.sources.store import committed_parts, new_version, read_latest, write_version

REPORT = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("data_lines", T.LongType()),
        T.StructField("loaded", T.LongType()),
        T.StructField("malformed", T.LongType()),
        T.StructField("bad_time", T.LongType()),
        T.StructField("priced", T.LongType()),
        T.StructField("first_time", T.TimestampNTZType()),
        T.StructField("last_time", T.TimestampNTZType()),
    ]
)


def _below(folder: str, path: Column) -> Column:
    """The part of a path below the folder, whatever the store's name before it."""
    plain = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", folder).rstrip("/") + "/"
    return F.substring(path, F.locate(plain, path) + len(plain), F.length(path))


def _literal(path: str) -> str:
    """A path in which no character stands for others."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def csv_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """``(file_name, path)`` of all files below a folder, empty ones included."""
    listed = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).text(_literal(folder)).inputFiles()
    files = spark.createDataFrame([(unquote(path),) for path in listed], "path string")
    return files.select(_below(folder, F.col("path")).alias("file_name"), "path")


def read_lines(spark: SparkSession, folder: str, paths: list[str], staging_dir: str) -> DataFrame:
    """The lines of some files as ``(file_name, line_no, line)``, numbered from 1.

    Large files are read in blocks by several tasks. The lines are staged in
    ``staging_dir``, so that the blocks stay as they were read; a line's number is
    its place in its block after the lines of the blocks before.
    """
    # File names come with their special characters encoded; a plus sign stands for itself.
    path = F.url_decode(F.regexp_replace("_metadata.file_path", r"\+", "%2B"))
    raw = spark.read.option("lineSep", "\n").text([_literal(path) for path in paths])
    lines = raw.select(_below(folder, path).alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    lines.write.parquet(staging_dir)
    lines = spark.read.parquet(staging_dir)
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_name", "block").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    return lines.join(blocks, ["file_name", "block"]).select("file_name", (F.col("before") + F.col("id") - F.col("first") + 1).alias("line_no"), "line")


def loaded_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per file ever loaded, with what it gave."""
    if not committed_parts(spark, f"{table_dir}/files"):
        return spark.createDataFrame([], REPORT)
    return read_latest(spark, f"{table_dir}/files", REPORT).select(*REPORT.names)


def _stored(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    loads = sorted(committed_parts(spark, f"{table_dir}/files"))
    if not loads:
        raise FileNotFoundError(f"no file has been loaded into {table_dir}")
    return spark.read.parquet(*[f"{table_dir}/loads/{load}/{name}" for load in loads])


def observations(spark: SparkSession, table_dir: str) -> DataFrame:
    """All loaded rows: ``(file_name, line_no, acpt_date, key, price)``."""
    return _stored(spark, table_dir, "observations")


def quarantined(spark: SparkSession, table_dir: str) -> DataFrame:
    """All lines that could not be read: ``(file_name, line_no, reason, line)``."""
    return _stored(spark, table_dir, "quarantine")


def store_files(spark: SparkSession, folder: str, files: list[tuple[str, str]], load_dir: str) -> DataFrame:
    """Write the rows of ``files`` (name and path) below ``load_dir``; returns what each gave."""
    lines = read_lines(spark, folder, [path for _, path in files], f"{load_dir}/lines")
    landed_csv.scan(lines).write.parquet(f"{load_dir}/observations")
    landed_csv.quarantine(lines).write.parquet(f"{load_dir}/quarantine")
    rows = spark.read.parquet(f"{load_dir}/observations").groupBy("file_name").agg(
        F.count("*").alias("loaded"), F.count("price").alias("priced"), F.min("acpt_date").alias("first_time"), F.max("acpt_date").alias("last_time")
    )
    bad = spark.read.parquet(f"{load_dir}/quarantine").groupBy("file_name").agg(
        F.count_if(F.col("reason") == "field_count").alias("malformed"), F.count_if(F.col("reason") == "bad_time").alias("bad_time")
    )
    # Files without a single data line are recorded too.
    names = spark.createDataFrame([(name,) for name, _ in files], "file_name string")
    found = names.join(rows, "file_name", "left").join(bad, "file_name", "left").fillna(0, ["loaded", "priced", "malformed", "bad_time"])
    return found.withColumn("data_lines", F.col("loaded") + F.col("malformed")).select(*REPORT.names)


def load_folder(spark: SparkSession, folder: str, table_dir: str) -> int:
    """Load the files below ``folder`` that ``table_dir`` does not hold yet; returns how many.

    A file is known by its name below the folder.
    """
    known = loaded_files(spark, table_dir).select("file_name")
    files = [(r.file_name, r.path) for r in csv_files(spark, folder).join(known, "file_name", "left_anti").orderBy("file_name").collect()]
    if files:
        load = new_version()
        report = store_files(spark, folder, files, f"{table_dir}/loads/{load}")
        write_version(report, f"{table_dir}/files", part=load)
    return len(files)

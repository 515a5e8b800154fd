"""Versioned table folders with an append-only commit log.

A writer puts its rows in a fresh folder and only then adds a commit record
(a folder of its own), so readers see either the previous version or the
complete new one, never a partial write, and concurrent writers never share
a folder. Nothing is deleted: rerunning a job adds a version.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

_COMMIT = T.StructType(
    [
        T.StructField("part", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("committed_at", T.StringType()),
    ]
)


def new_version() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def version_path(table_dir: str, part: str, version: str) -> str:
    return f"{table_dir}/data/part={part or '_'}/version={version}"


def write_version(
    df: DataFrame,
    table_dir: str,
    version: str | None = None,
    part: str = "",
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as a new version of part ``part`` of ``table_dir``.

    ``partition_by`` lays the rows out in column folders, so readers that
    filter on those columns list and read only the matching folders.
    """
    version = version or new_version()
    folder = version_path(table_dir, part, version)
    if partition_by:
        # About one file per folder: rows are rebalanced by the folder
        # columns, and adaptive execution splits a folder that is too large.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    spark = df.sparkSession
    # Built from literals, so that no Python worker takes part.
    values = (part or "_", version, dt.datetime.now(dt.timezone.utc).isoformat())
    record = spark.range(1, numPartitions=1).select(*[F.lit(v).alias(name) for v, name in zip(values, _COMMIT.names)])
    # Each commit is its own folder, so concurrent writers never share one.
    record.write.mode("errorifexists").json(f"{table_dir}/_commits/{version}-{uuid.uuid4().hex[:8]}")
    return version


def commits(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(part, version)`` of the latest committed version of every part."""
    log = spark.read.schema(_COMMIT).json(f"{table_dir}/_commits/*")
    return log.groupBy("part").agg(F.max(F.struct("committed_at", "version"))["version"].alias("version"))


def committed_parts(spark: SparkSession, table_dir: str) -> set[str]:
    """Names of parts with a committed version (a small list, one per part)."""
    try:
        rows = commits(spark, table_dir).select("part").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()  # no commit log yet
    return {r["part"] for r in rows}


def read_latest(spark: SparkSession, table_dir: str, schema: T.StructType | None = None, part: str | None = None) -> DataFrame:
    """Rows of the latest committed version of every part, or of one.

    Without a committed version the result is empty if a ``schema`` is given.
    """
    try:
        latest = commits(spark, table_dir).where(F.lit(part is None) | (F.col("part") == F.lit(part))).collect()
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        latest = []  # no commit log yet
    paths = [f"{table_dir}/data/part={r['part']}/version={r['version']}" for r in latest]
    if not paths:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {table_dir}")
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.option("basePath", f"{table_dir}/data").parquet(*paths).drop("part", "version")

"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that keep state between runs (stream checkpoints, finished-key
    records, written tables) put it below this folder, which every executor
    and the driver can reach. Only a local-mode session without the setting
    gets a folder of its own, since there driver and executors share one
    machine; a cluster session without it is an error.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder that all executors share")
        path = tempfile.mkdtemp(prefix="daycast-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path.rstrip("/")


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``spark.checkpoint.dir`` effective for ``DataFrame.checkpoint``."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def model_partitions(spark: SparkSession) -> int:
    """How many tasks to spread per-key model fitting over.

    Fitting is CPU-bound per key while its input is small, so it is spread by
    the cluster's cores rather than by input bytes: one task per core or
    shuffle partition, whichever are more. The
    kernels score a whole task's keys together, so a task's cost is a fixed
    part (loops over time) plus a small part per key, and fuller tasks are
    cheaper per key. ``daycast.model.partitions`` overrides the count.
    """
    conf = spark.conf.get("daycast.model.partitions", None)
    if conf:
        return int(conf)
    # A cluster that grows on demand may have few cores yet when a job is planned.
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")), 1)

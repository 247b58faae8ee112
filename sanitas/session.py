"""Session settings and the shared work folder that jobs write to."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on; applied only where a caller builds its own session.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session for local runs and tests; on a cluster use the session the platform provides."""
    builder = SparkSession.builder.master(master).appName("sanitas")
    for key, value in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`; every executor can read it."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def settle(df: DataFrame) -> DataFrame:
    """Write `df` to the cluster's checkpoint folder and continue from there.

    Later steps read the same rows in the same partitions even if executors are lost, and nothing
    before this point is computed twice.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


# Bumped whenever the layout of job outputs or streaming state changes, so old folders are not resumed.
RUN_LAYOUT_VERSION = "1"


def result_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run's result, so that results of earlier runs stay readable."""
    return f"{shared_dir(spark)}/sanitas-runs/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, *inputs: object) -> str:
    """The output folder of one job for the given inputs, under the shared folder.

    The same job and inputs always give the same folder, so a job stopped part-way and started again
    resumes its stream checkpoint or replaces its own earlier output instead of starting a second
    copy. Loads of several months into one warehouse share a folder. Nothing is ever removed.
    """
    key = "\x1f".join([RUN_LAYOUT_VERSION, job, *(str(i) for i in inputs)])
    return f"{shared_dir(spark)}/sanitas-runs/{job}/{hashlib.sha1(key.encode()).hexdigest()[:16]}"

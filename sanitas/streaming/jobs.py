"""Streaming jobs run to completion over the warehouse's extract file.

Each job streams the extract stored under `root`, processes everything available
(`trigger(availableNow=True)`), and returns its final result read back from storage. Checkpoints and
outputs live in the job's folder under the session's shared checkpoint folder, the same folder for the
same inputs: running a job again resumes from its checkpoint, so lines already processed are neither
lost nor counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sanitas.plans.blocks import DEFAULT_LOAD_TIME
from sanitas.plans.loading import REGISTER_COLUMNS
from sanitas.schema import EXTRATO_INTERNACOES
from sanitas.session import job_dir
from sanitas.sources.sinks import read_if_present
from sanitas.streaming import extract_stream as xs

EXTRACT_FILE = "extrato_internacoes.parquet"


def _source(spark: SparkSession, root: str, run: str) -> DataFrame:
    """The extract, one file or a folder of them, as a stream; files that were already read must not have changed.

    A stream knows files by their path, so it would skip a new extract under an old name without a word.
    """
    path = f"{root.rstrip('/')}/{EXTRACT_FILE}"
    files = spark.read.schema(EXTRATO_INTERNACOES.ddl).parquet(path).selectExpr(
        "_metadata.file_path AS path", "_metadata.file_modification_time AS modified", "_metadata.file_size AS size"
    ).distinct().checkpoint()
    known = read_if_present(spark, f"{run}/_files", "path string, modified timestamp, size bigint")
    if known is not None:
        changed = known.union(files).distinct().groupBy("path").count().where("count > 1").first()
        if changed:
            raise ValueError(f"{changed.path} changed after it was read; store new lines under a new file name")
    files.write.mode("append").parquet(f"{run}/_files")
    # As a pattern, the path may name a single file as well as a folder.
    return xs.read_extract_stream(spark, path[:-1] + f"[{path[-1]}]")


def stream_admissions(spark: SparkSession, root: str, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    run = job_dir(spark, "stream_admissions", root)
    xs.start_admission_stream(spark, root, _source(spark, root, run), run, f"{run}/_checkpoint", load_time).awaitTermination()
    return xs.streamed_admissions(spark, run).select(*REGISTER_COLUMNS)


def stream_admission_month_counts(spark: SparkSession, root: str) -> DataFrame:
    run = job_dir(spark, "stream_admission_month_counts", root)
    xs.start_month_counts(_source(spark, root, run), run, f"{run}/_checkpoint").awaitTermination()
    return xs.month_counts(spark, run)


def stream_rejection_counts(spark: SparkSession, root: str) -> DataFrame:
    run = job_dir(spark, "stream_rejection_counts", root)
    xs.start_rejection_counts(spark, root, _source(spark, root, run), run, f"{run}/_checkpoint").awaitTermination()
    return xs.rejection_counts(spark, run)


def stream_waterborne_weekly_alerts(spark: SparkSession, root: str) -> DataFrame:
    run = job_dir(spark, "stream_waterborne_weekly_alerts", root)
    xs.start_waterborne_alerts(spark, root, _source(spark, root, run), run, f"{run}/_checkpoint").awaitTermination()
    return xs.waterborne_alerts(spark, run)

"""Writing warehouse tables: whole-table overwrites and idempotent appends by batch.

An append is written into its own batch folder inside the table folder
(`<table>/load_batch=<id>/ds_competencia=<yyyyMM>/...`). Rewriting a batch replaces only that folder,
so a batch that is run again after a failure replaces its own earlier output instead of adding rows
twice, and readers of the table folder see stored files plus every committed batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, functions as F

from sanitas.schema import spec

BATCH_COLUMN = "load_batch"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), sort_by: tuple[str, ...] = ()) -> None:
    """Overwrite the table at `path` with `df`; rerunning gives the same table.

    `sort_by` orders rows within each written file, so Parquet row-group statistics on those columns let
    later scans skip row groups (municipality filters on the admission fact, for instance).
    Rows of a partitioned table are gathered by folder first, so that not every task writes a file into every
    folder; adaptive execution splits folders that are too large for one task.
    """
    _writer(df, partition_by, sort_by).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...], sort_by: tuple[str, ...] = ()) -> None:
    """Overwrite just those partitions of the table at `path` that `df` has rows for; others keep their files.

    `df` must not read from `path` any more: settle it first.
    """
    _writer(df, partition_by, sort_by).option("partitionOverwriteMode", "dynamic").parquet(path)


def _writer(df: DataFrame, partition_by: tuple[str, ...], sort_by: tuple[str, ...]) -> DataFrameWriter:
    if partition_by:
        df = df.hint("rebalance", *map(F.col, partition_by))
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    writer = df.write.mode("overwrite")
    return writer.partitionBy(*partition_by) if partition_by else writer


def read_if_present(spark: SparkSession, path: str, schema: str, base: str | None = None) -> DataFrame | None:
    """The Parquet files at `path` with the given schema; None if there is no such folder yet."""
    reader = spark.read.schema(schema)
    try:
        return (reader.option("basePath", base) if base else reader).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


KEY_RANGE = "batch string, start_after bigint, rows bigint"


def first_free_key(spark: SparkSession, target: str, batch_id: str, rows: int, stored_max: int) -> int:
    """The largest key taken before this batch, and a note of the keys it takes.

    A batch that is loaded again with as many rows gets its keys again; otherwise keys continue after the
    stored table and all other batches. Only the notes are read, one row for each batch.
    """
    noted = read_if_present(spark, f"{target}/_keys/*", KEY_RANGE)
    taken = {r.batch: (r.start_after, r.rows) for r in noted.collect()} if noted is not None else {}
    if batch_id in taken and taken[batch_id][1] == rows:
        return taken[batch_id][0]
    start = max([stored_max, *(first + n for name, (first, n) in taken.items() if name != batch_id)])
    spark.createDataFrame([(batch_id, start, rows)], KEY_RANGE).coalesce(1).write.mode("overwrite").parquet(f"{target}/_keys/{batch_id}")
    return start


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the table's declared columns in order, adding missing ones as typed NULLs."""
    s = spec(table)
    return df.select(*[
        (F.col(c).cast(t) if c in df.columns else F.lit(None).cast(t)).alias(c) for c, t in s.columns
    ])


def append_batch(
    df: DataFrame, table_dir: str, batch_id: str, partition_by: tuple[str, ...] = ("ds_competencia",),
    sort_by: tuple[str, ...] = ("id_municipio", "id_tempo_internacao"),
) -> str:
    """Write one batch into `table_dir/load_batch=<batch_id>`, replacing any earlier try of it."""
    path = f"{table_dir.rstrip('/')}/{BATCH_COLUMN}={batch_id}"
    write_table(df, path, partition_by, sort_by)
    return path


def read_batches(spark: SparkSession, table_dir: str, table: str, exclude_batch: str | None = None) -> DataFrame | None:
    """All committed batches of an appended table, optionally without one batch (pruned by folder).

    Returns None when no batch has been written yet.
    """
    df = read_if_present(spark, f"{table_dir.rstrip('/')}/{BATCH_COLUMN}=*", f"{spec(table).ddl}, {BATCH_COLUMN} string", table_dir)
    if df is None:
        return None
    if exclude_batch is not None:
        df = df.where(F.col(BATCH_COLUMN) != exclude_batch)
    return conform(df, table)

"""Structured Streaming jobs over an arriving admission extract.

The extract folder is read as a file stream with the declared all-text schema; progress lives in a
checkpoint folder, so a stopped job restarts where it left off. Every micro-batch sink writes into a
folder named for its batch id and overwrites it, so a batch processed again after a failure replaces
its own earlier output: restarts neither lose nor repeat lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from sanitas.functions.text import clean, compact_date, disease_code3
from sanitas.operators.bands import in_segment, range_segments
from sanitas.operators.derive import max_key
from sanitas.operators.quality import failed_rules_column
from sanitas.plans.loading import (
    admission_batch_rules,
    register_lines,
)
from sanitas.schema import EXTRATO_INTERNACOES, spec
from sanitas.session import settle
from sanitas.sources import sinks
from sanitas.sources.extract import ingest_admissions, resolve_municipality
from sanitas.sources.warehouse import Warehouse

WATERBORNE_ALERT_THRESHOLD = 3


def read_extract_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The extract folder as a file stream of Parquet files with the declared all-text schema."""
    reader = spark.readStream.schema(EXTRATO_INTERNACOES.ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run(query_builder, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _batch_name(prefix: str, batch_id: int) -> str:
    return f"{prefix}-{batch_id:010d}"


def _read_parts(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    found = sinks.read_if_present(spark, f"{folder}/batch=*", schema)
    return spark.createDataFrame([], schema) if found is None else found


# --- appending the stream to the admission table ------------------------------------------------


def start_admission_stream(
    spark: SparkSession, root: str, source: DataFrame, target: str, checkpoint: str, load_time: dt.datetime,
    available_now: bool = True,
) -> StreamingQuery:
    """Register each micro-batch as a batch load does and append it to `target`/fato_internacoes.

    Batch b is stamped `load_time + b seconds`, a pure function of the batch, so a replayed batch is
    identical. Keys continue after the stored table and all other batches; a replay gets its keys again. Patients
    and hospitals are linked as in a batch load.
    """
    wh = Warehouse(spark, root)
    stored_max = max_key(wh.fato_internacoes, "id_internacao").first().max_key

    def process(batch: DataFrame, batch_id: int) -> None:
        register_lines(batch, wh, target, _batch_name("stream", batch_id), stored_max, load_time + dt.timedelta(seconds=batch_id))

    return _run(source.writeStream.foreachBatch(process), checkpoint, available_now)


def streamed_admissions(spark: SparkSession, target: str) -> DataFrame:
    """Rows the admission stream has appended so far."""
    df = sinks.read_batches(spark, f"{target}/fato_internacoes", "fato_internacoes")
    if df is None:
        return spark.createDataFrame([], spec("fato_internacoes").ddl)
    return df


# --- running line counts per admission month ----------------------------------------------------


def start_month_counts(source: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running line count per (admission month, trimmed authorisation number) in the state store.

    Update mode emits the changed keys of each trigger; they are written into a folder per batch.
    A late line simply updates its month's state; nothing is dropped.
    """
    keyed = source.select(
        F.date_format(compact_date("admission_date"), "yyyy-MM").alias("month"), clean("aih").alias("aih_key")
    )
    counts = keyed.groupBy("month", "aih_key").agg(F.count(F.lit(1)).alias("lines"))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{target}/changes/batch={batch_id:010d}"
        )

    return _run(counts.writeStream.outputMode("update").foreachBatch(process), checkpoint, available_now)


def month_counts(spark: SparkSession, target: str) -> DataFrame:
    """Final rows: per month, lines and distinct non-empty authorisation numbers."""
    changes = _read_parts(spark, f"{target}/changes", "month string, aih_key string, lines bigint, batch_id bigint")
    latest = changes.groupBy("month", "aih_key").agg(F.max_by("lines", "batch_id").alias("lines"))
    return latest.groupBy("month").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.count("aih_key").alias("distinct_aih")
    )


# --- rejected lines per validation rule ---------------------------------------------------------


def start_rejection_counts(spark: SparkSession, root: str, source: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Validate each micro-batch, quarantine its rejected lines and record its per-rule counts."""
    wh = Warehouse(spark, root)

    def process(batch: DataFrame, batch_id: int) -> None:
        typed = ingest_admissions(batch, wh.dim_cid10_categoria, wh.dim_municipio, wh.dim_desfecho_internacao, keep_raw=True)
        checked = typed.withColumn("failed_rules", failed_rules_column(admission_batch_rules())).checkpoint(eager=True)
        rejected = checked.where(F.size("failed_rules") > 0).drop("_disease_text", "_outcome_text")
        rejected.write.mode("overwrite").parquet(f"{target}/quarantine/batch={batch_id:010d}")
        counts = rejected.select(F.explode("failed_rules").alias("rule")).groupBy("rule").agg(F.count(F.lit(1)).alias("lines"))
        counts.write.mode("overwrite").parquet(f"{target}/rule_counts/batch={batch_id:010d}")

    return _run(source.writeStream.foreachBatch(process), checkpoint, available_now)


def rejection_counts(spark: SparkSession, target: str) -> DataFrame:
    parts = _read_parts(spark, f"{target}/rule_counts", "rule string, lines bigint")
    return parts.groupBy("rule").agg(F.sum("lines").cast("bigint").alias("lines"))


# --- weekly waterborne alerts -------------------------------------------------------------------


def start_waterborne_alerts(
    spark: SparkSession, root: str, source: DataFrame, target: str, checkpoint: str,
    threshold: int = WATERBORNE_ALERT_THRESHOLD, available_now: bool = True,
) -> StreamingQuery:
    """Count waterborne lines per (municipality, week) in the state store; alert at `threshold`.

    Lines are classified with a stream-static join against the disease groups cut into disjoint
    winning segments (so each line belongs to at most one segment). The segments are made once, before the
    stream starts, and broadcast; only waterborne lines go on to the stream-static join that resolves their
    municipality by the official codes. Running counts live in the checkpoint's state store;
    each trigger writes the weeks whose count reached the threshold into its own batch folder.
    """
    wh = Warehouse(spark, root)
    segments = settle(range_segments(wh.dim_cid10_grupo, "id_grupo", ("fl_veiculacao_hidrica",)).where("fl_veiculacao_hidrica"))
    lines = source.select(
        "municipality_code", disease_code3("disease_code").alias("code3"), compact_date("admission_date").alias("dt")
    ).where("dt IS NOT NULL")
    waterborne = lines.join(F.broadcast(segments), in_segment("code3")).select("municipality_code", "dt")
    water = resolve_municipality(waterborne, "municipality_code", wh.dim_municipio).where("id_municipio IS NOT NULL")
    counts = water.groupBy("id_municipio", F.date_trunc("week", "dt").cast("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("cases")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("cases") >= threshold).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode(
            "overwrite"
        ).parquet(f"{target}/alerts/batch={batch_id:010d}")

    return _run(counts.writeStream.outputMode("update").foreachBatch(process), checkpoint, available_now)


def waterborne_alerts(spark: SparkSession, target: str, threshold: int = WATERBORNE_ALERT_THRESHOLD) -> DataFrame:
    """Weeks that reached the threshold, with their latest running count."""
    parts = _read_parts(spark, f"{target}/alerts", "id_municipio bigint, week_start date, cases bigint, batch_id bigint")
    return (
        parts.groupBy("id_municipio", "week_start").agg(F.max_by("cases", "batch_id").alias("cases"))
        .where(F.col("cases") >= threshold)
    )

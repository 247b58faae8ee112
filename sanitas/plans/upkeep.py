"""Keeping stored admissions and their summaries current without going over the whole history again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sanitas.functions.text import valid_competence
from sanitas.schema import spec
from sanitas.session import result_dir, settle
from sanitas.sources.sinks import replace_partitions, write_table
from sanitas.sources.warehouse import Warehouse

#: Names the folder of admissions without a usable billing month, and of batches without a load time.
NO_MONTH = "unknown"
#: 2 to the power of this many registers make a distinct count accurate to about 0.8 %.
SKETCH_SIZE = 14


# --- outcomes that become known later ------------------------------------------------------------


def store_by_month(adm: DataFrame, path: str) -> None:
    """Write admissions with one folder for each billing month; all their columns stay in the files."""
    write_table(adm.withColumn("month", _billing_month()), path, ("month",), ("id_municipio", "id_tempo_internacao"))


def _billing_month() -> F.Column:
    return F.when(valid_competence("ds_competencia"), F.col("ds_competencia")).otherwise(NO_MONTH)


def stored_by_month(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{spec('fato_internacoes').ddl}, month string").parquet(path)


def correct_outcomes(spark: SparkSession, path: str, corrections: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Set the outcome and death flag of stored admissions; returns `id_internacao` of those corrected.

    `corrections` has `id_internacao` and the new `co_desfecho`. Of a code that is listed twice the lowest outcome
    counts; a code that isn't listed corrects nothing, and of several corrections of one admission the lowest code
    counts. The death flag becomes the outcome's, even if that is NULL. Only billing months that hold a corrected
    admission are written again, so applying the same corrections twice changes nothing.
    """
    listed = outcomes.groupBy("co_desfecho").agg(F.min(F.struct("id_desfecho", "fl_obito")).alias("outcome"))
    applied = corrections.join(listed, "co_desfecho").groupBy("id_internacao").agg(F.min_by("outcome", "co_desfecho").alias("outcome"))
    stored = stored_by_month(spark, path)
    found = settle(applied.join(stored.select("id_internacao", "month"), "id_internacao"))
    touched = stored.join(F.broadcast(found.select("month").distinct()), "month", "left_semi")
    joined = touched.join(found.select("id_internacao", "outcome"), "id_internacao", "left")
    corrected = joined.withColumns({
        c: F.when(F.col("outcome").isNotNull(), F.col(f"outcome.{c}")).otherwise(F.col(c)) for c in ("id_desfecho", "fl_obito")
    }).select(*stored.columns)
    replace_partitions(settle(corrected), path, ("month",), ("id_municipio", "id_tempo_internacao"))
    return found.select("id_internacao")


def apply_outcome_corrections(adm: DataFrame, corrections: DataFrame, outcomes: DataFrame, path: str) -> DataFrame:
    """Store admissions by billing month under `path`, correct them there and return all of them, marked where corrected."""
    spark = adm.sparkSession
    store_by_month(adm, path)
    done = correct_outcomes(spark, path, corrections, outcomes).withColumn("corrected", F.lit(True))
    return stored_by_month(spark, path).join(done, "id_internacao", "left").select(
        "id_internacao", "ds_competencia", "id_desfecho", "fl_obito", F.coalesce("corrected", F.lit(False)).alias("corrected")
    )


# --- figures that are refreshed with each load ----------------------------------------------------

PARTIAL = "mes_referencia string, n bigint, cost decimal(38,2), places binary, authorisations binary, batch string"


def add_to_summaries(new: DataFrame, path: str) -> None:
    """Store partial results for each load month in `new`, in place of any that a month had before.

    Every month has to come whole. Distinct municipalities and authorisations are kept as sketches, which can be merged.
    """
    partial = new.groupBy(F.date_format("dt_carga_etl", "yyyy-MM").alias("mes_referencia")).agg(
        F.count("*").alias("n"), F.sum("vl_total_internacao").cast("decimal(38,2)").alias("cost"),
        F.hll_sketch_agg("id_municipio", SKETCH_SIZE).alias("places"), F.hll_sketch_agg("co_aih", SKETCH_SIZE).alias("authorisations"),
    )
    replace_partitions(partial.withColumn("batch", F.coalesce("mes_referencia", F.lit(NO_MONTH))), path, ("batch",))


def load_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Volume and coverage as they stood after each load month, from the stored partial results alone."""
    so_far = Window.orderBy(F.col("mes_referencia").asc_nulls_first())
    distinct = lambda c: F.hll_sketch_estimate(F.hll_union_agg(c).over(so_far)).cast("double")
    return spark.read.schema(PARTIAL).parquet(path).select(
        "mes_referencia", F.col("n").alias("registros_processados"), F.sum("n").over(so_far).alias("admissions_to_date"),
        F.sum("cost").over(so_far).cast("decimal(22,2)").alias("cost_to_date"),
        distinct("places").alias("municipalities_to_date"), distinct("authorisations").alias("authorisations_to_date"),
    )


def refresh_load_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The history once, then the latest load month as a refresh that reads only that month."""
    adm = Warehouse(spark, root).fato_internacoes.select("dt_carga_etl", "vl_total_internacao", "id_municipio", "co_aih")
    path = f"{result_dir(spark, 'refresh_load_summaries')}/summaries"
    latest = adm.agg(F.date_trunc("month", F.max("dt_carga_etl")).cast("timestamp_ntz")).first()[0]
    if latest is None:
        add_to_summaries(adm, path)
    else:
        add_to_summaries(adm.where(F.col("dt_carga_etl").isNull() | (F.col("dt_carga_etl") < F.lit(latest))), path)
        add_to_summaries(adm.where(F.col("dt_carga_etl") >= F.lit(latest)), path)
    return load_summaries(spark, path)

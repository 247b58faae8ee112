"""Derived columns, defaults, audit stamps, surrogate keys and the death-flag synchronisation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from sanitas.schema import spec


def municipality_upper_name(mun: DataFrame) -> DataFrame:
    """Upper-cased name by Unicode case rules, accents and spacing kept."""
    return mun.withColumn("ds_municipio_upper", F.upper("ds_municipio"))


def population_density(population: Column, area: Column) -> Column:
    """Population as decimal(12,4) over area, as decimal(29,17) rounded half up.

    NULL when the area is 0 or NULL, the population is NULL, or the population does not fit
    decimal(12,4) (100,000,000 or more).
    """
    return (population.try_cast("decimal(12,4)") / F.nullif(area, F.lit(0))).cast("decimal(29,17)")


def with_population_density(mun: DataFrame) -> DataFrame:
    return mun.withColumn("nu_densidade_demo", population_density(F.col("nu_populacao"), F.col("nu_area_km2")))


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """Add the declared default for every defaulted column the batch omits.

    A column present in the batch keeps its values, NULLs included: a default applies to an omitted
    column, never to an explicit NULL.
    """
    s = spec(table)
    types = dict(s.columns)
    missing = {c: F.lit(v).cast(types[c]) for c, v in s.defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def stamp_audit_columns(df: DataFrame, table: str, now: dt.datetime | None = None) -> DataFrame:
    """Stamp the table's creation/load timestamps with one insert time for the whole batch.

    Pass `now` to make reruns reproducible; without it the query's start time is used.
    """
    s = spec(table)
    stamp = F.lit(now).cast("timestamp_ntz") if now is not None else F.localtimestamp()
    return df.withColumns({c: stamp for c in s.audit_columns})


def assign_surrogate_keys(batch: DataFrame, start_after: DataFrame | int, key: str) -> DataFrame:
    """Number the rows of `batch` start+1, start+2, ... after the largest stored key.

    `start_after` is an int or a one-row frame with a column `max_key`. The batch is first
    checkpointed to the shared checkpoint folder so that partitions and their row order are fixed: a
    lost executor then recomputes the same numbering. Each partition counts its rows, the partition
    offsets come from a running sum over the (small, one row per partition) count table, and each row
    gets offset + its position in the partition. No global sort and no single-task window is used; the
    set of keys does not depend on how the data are partitioned.
    """
    stable = batch.checkpoint(eager=True)
    spark = stable.sparkSession
    numbered = stable.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_part", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    if isinstance(start_after, int):
        base = spark.range(1).select(F.lit(start_after).cast("bigint").alias("max_key"))
    else:
        base = start_after.select(F.coalesce(F.col("max_key").cast("bigint"), F.lit(0).cast("bigint")).alias("max_key"))
    return (
        numbered.join(F.broadcast(offsets), "_part", "inner")
        .crossJoin(F.broadcast(base))
        .withColumn(key, F.col("max_key") + F.col("_offset") + F.col("_pos") + 1)
        .drop("_part", "_pos", "_offset", "max_key")
    )


def max_key(df: DataFrame, key: str) -> DataFrame:
    """One-row frame with the largest stored key (0 for an empty table)."""
    return df.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint").alias("max_key"))


def sync_death_flag(adm: DataFrame, outcomes: DataFrame, touched: DataFrame | None = None) -> DataFrame:
    """Copy the outcome's death flag onto touched admissions, as an insert/update trigger would.

    A matched outcome sets `fl_obito` to its flag, even when that flag is NULL; a NULL or unknown
    outcome keeps the admission's own flag. With `touched` (a frame of `id_internacao`), other rows are
    unchanged; without it every row is resynchronised. Applying it twice equals applying it once.
    """
    o = outcomes.select(F.col("id_desfecho").alias("_o_id"), F.col("fl_obito").alias("_o_flag"))
    joined = adm.join(o, F.col("id_desfecho") == F.col("_o_id"), "left")
    hit = F.col("_o_id").isNotNull()
    if touched is not None:
        joined = joined.join(touched.select("id_internacao").distinct().withColumn("_touched", F.lit(True)), "id_internacao", "left")
        hit = hit & F.col("_touched").isNotNull()
    out = joined.withColumn("fl_obito", F.when(hit, F.col("_o_flag")).otherwise(F.col("fl_obito")))
    return out.select(*adm.columns)

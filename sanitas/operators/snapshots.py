"""Social-indicator snapshots: merging reloads and attaching the snapshot in force at a date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

SNAPSHOT_KEY = ("id_municipio", "id_tempo")


def merge_snapshots(ind: DataFrame) -> DataFrame:
    """Keep one row per (municipality, date): the latest load, NULL load time oldest, then highest id.

    The choice depends only on the rows of a pair, so merging in any order or batch split, or merging
    the output again, gives the same table. Each pair holds only its own reloads, so the window groups
    stay small; Spark pushes the top-1 limit below the shuffle.
    """
    order = Window.partitionBy(*SNAPSHOT_KEY).orderBy(
        F.col("dt_carga_etl").desc_nulls_last(), F.col("id_indicador").desc()
    )
    return ind.withColumn("_pick", F.row_number().over(order)).filter("_pick = 1").drop("_pick")


def snapshot_validity(ind: DataFrame, columns: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Merged snapshots with the half-open day range `[valid_from, valid_to)` in which each is in force.

    `valid_to` is the next snapshot date of the same municipality (NULL for the latest). The window is
    partitioned by municipality over merged snapshots, at most one row per calendar day per place.
    """
    merged = merge_snapshots(ind)
    nxt = Window.partitionBy("id_municipio").orderBy("id_tempo")
    keep = ["id_municipio", "id_tempo", *[c for c in columns if c not in ("id_municipio", "id_tempo")]]
    return (
        merged.select(*keep)
        .withColumn("valid_to", F.lead("id_tempo").over(nxt))
        .withColumnRenamed("id_tempo", "valid_from")
    )


def join_asof(
    facts: DataFrame,
    ind: DataFrame,
    day_col: str,
    columns: list[str] | tuple[str, ...] = ("id_indicador", "nu_perc_esgoto_tratado", "id_nivel_saneamento"),
    prefix: str = "",
    snapshot_day: str | None = None,
) -> DataFrame:
    """Attach to each fact row the latest snapshot of its municipality dated on or before `day_col`.

    A left equi-join on municipality with a range condition on the validity interval: intervals do
    not overlap, so the row count is preserved, and rows without a snapshot get NULLs. The join needs
    no window over the fact table, so a municipality holding a large share of the rows does not
    gather them in one task; adaptive execution splits a skewed join partition if the interval side
    is too large to broadcast.
    """
    valid = snapshot_validity(ind, columns)
    renames = {c: f"{prefix}{c}" for c in columns}
    v = valid.select(
        F.col("id_municipio").alias("_v_mun"),
        F.col("valid_from").alias("_v_from"),
        F.col("valid_to").alias("_v_to"),
        *[F.col(c).alias(renames[c]) for c in columns],
    )
    cond = (
        (F.col("id_municipio") == F.col("_v_mun"))
        & (F.col(day_col) >= F.col("_v_from"))
        & (F.col("_v_to").isNull() | (F.col(day_col) < F.col("_v_to")))
    )
    out = facts.join(v, cond, "left")
    if snapshot_day:
        out = out.withColumn(snapshot_day, F.col("_v_from"))
    return out.drop("_v_mun", "_v_from", "_v_to")

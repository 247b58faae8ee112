"""Star joins between the admission fact and its dimensions.

Dimensions are joined by their surrogate key. Spark chooses broadcast hash joins for dimensions whose
measured size is under `spark.sql.autoBroadcastJoinThreshold` and sort-merge joins beyond it, and
adaptive execution re-plans on the sizes seen at run time; no broadcast is forced here, so a
dimension that grows is never shipped whole to every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sanitas.functions.calendar import day_to_date, in_calendar


def disease_hierarchy(categories: DataFrame, groups: DataFrame, chapters: DataFrame | None = None) -> DataFrame:
    """Category -> group (-> chapter) along the stored keys, inner: one row per fully linked category."""
    h = categories.select("id_categoria", "id_grupo", "co_categoria", "fl_notificacao_compulsoria").join(
        groups.select("id_grupo", "id_capitulo", "co_grupo", "fl_veiculacao_hidrica", "fl_doenca_cronica"),
        "id_grupo",
        "inner",
    )
    if chapters is not None:
        h = h.join(chapters.select("id_capitulo", "co_capitulo", "fl_infectocontagioso"), "id_capitulo", "inner")
    return h


def join_disease_hierarchy(
    adm: DataFrame, categories: DataFrame, groups: DataFrame, chapters: DataFrame | None = None
) -> DataFrame:
    """Attach category, group and (optionally) chapter codes and flags; unlinked admissions drop."""
    # One small table at a time: Spark takes a join of dimensions for as large as their product.
    linked = adm.join(
        categories.select(F.col("id_categoria").alias("id_cid10_categoria"), "id_grupo", "co_categoria", "fl_notificacao_compulsoria"),
        "id_cid10_categoria", "inner",
    ).join(groups.select("id_grupo", "id_capitulo", "co_grupo", "fl_veiculacao_hidrica", "fl_doenca_cronica"), "id_grupo", "inner")
    if chapters is not None:
        linked = linked.join(chapters.select("id_capitulo", "co_capitulo", "fl_infectocontagioso"), "id_capitulo", "inner")
    return linked


def join_dimension(adm: DataFrame, mun: DataFrame, columns: tuple[str, ...] = ("ds_municipio", "id_estado")) -> DataFrame:
    """Inner star join of admissions to their municipality; admissions of unknown places drop."""
    return adm.join(mun.select("id_municipio", *columns), "id_municipio", "inner")


def join_geography(mun: DataFrame, states: DataFrame) -> DataFrame:
    """Municipality to its state and macro-region through the municipality's own state key."""
    return mun.join(
        states.select("id_estado", "sg_uf", "ds_estado", "id_regiao"), "id_estado", "inner"
    )


def join_admission_dates(adm: DataFrame, day_col: str = "id_tempo_internacao", discharge_col: str = "id_tempo_alta") -> DataFrame:
    """Resolve day keys to dates over the calendar 1..4018: admission date required, discharge optional.

    The calendar is dense, so the join to it is an arithmetic mapping plus a range test, with no
    shuffle.
    """
    return (
        adm.where(in_calendar(day_col))
        .withColumn("dt_internacao", day_to_date(day_col))
        .withColumn(
            "dt_alta", F.when(in_calendar(discharge_col), day_to_date(discharge_col))
        )
        .withColumn("nu_ano", F.year("dt_internacao").cast("smallint"))
        .withColumn("nu_mes", F.month("dt_internacao").cast("smallint"))
    )


def join_indicators_all(adm: DataFrame, ind: DataFrame, columns: tuple[str, ...] = ("id_indicador", "nu_perc_esgoto_tratado", "id_nivel_saneamento")) -> DataFrame:
    """Every admission paired with every snapshot of its municipality, with no time condition."""
    return adm.join(ind.select("id_municipio", *columns), "id_municipio", "inner")

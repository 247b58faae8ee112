"""The warehouse's two reporting views and its savings benchmark, plus their date-aligned forms.

The views join admissions to every snapshot of their municipality with no time condition, so an
admission counts once per snapshot. The plain forms keep that behaviour; the aligned forms use the
snapshot in force at admission. Both aggregate each side per municipality before the many-to-many
join, so no admission-by-snapshot product is ever materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sanitas.functions.numeric import mean_half_up
from sanitas.operators.joins import join_disease_hierarchy
from sanitas.operators.snapshots import join_asof
from sanitas.schema import SPECS
from sanitas.sources.warehouse import Warehouse

BENCHMARK_MESSAGE = "A economia projetada é baseada na média ideal de: "
SERVED_ABOVE = 90


def _chronic_deaths(wh: Warehouse) -> DataFrame:
    adm = wh.fato_internacoes.where(F.col("fl_obito"))
    linked = join_disease_hierarchy(adm, wh.dim_cid10_categoria, wh.dim_cid10_grupo)
    return linked.where(F.col("fl_doenca_cronica"))


def chronic_mortality_by_sanitation_df(wh: Warehouse) -> DataFrame:
    """Chronic-disease deaths by municipality name and stored sanitation band, as the view counts them.

    A death counts once per snapshot of its municipality (reloads included) in that snapshot's band;
    namesakes merge because the grouping is by name. Deaths are counted per municipality and snapshots
    per (municipality, band) first; the product of the two counts equals the joined row count.
    """
    deaths = _chronic_deaths(wh).groupBy("id_municipio").agg(F.count(F.lit(1)).alias("deaths"))
    snaps = (
        wh.fato_indicadores_sociais.select("id_municipio", "id_nivel_saneamento")
        .join(wh.dim_nivel_saneamento.select("id_nivel_saneamento", "ds_nivel"), "id_nivel_saneamento", "inner")
        .groupBy("id_municipio", "ds_nivel")
        .agg(F.count(F.lit(1)).alias("snapshots"))
    )
    mun = wh.dim_municipio.select("id_municipio", "ds_municipio")
    return (
        deaths.join(mun, "id_municipio", "inner")
        .join(snaps, "id_municipio", "inner")
        .groupBy("ds_municipio", "ds_nivel")
        .agg(F.sum(F.col("deaths") * F.col("snapshots")).cast("bigint").alias("total_obitos"))
    )


def chronic_mortality_by_sanitation_aligned_df(wh: Warehouse) -> DataFrame:
    """Chronic-disease deaths per municipality and band, each under the snapshot in force at admission."""
    deaths = join_asof(_chronic_deaths(wh), wh.fato_indicadores_sociais, "id_tempo_internacao", ("id_nivel_saneamento",))
    return (
        deaths.join(wh.dim_nivel_saneamento.select("id_nivel_saneamento", "ds_nivel"), "id_nivel_saneamento", "inner")
        .join(wh.dim_municipio.select("id_municipio", "ds_municipio"), "id_municipio", "inner")
        .groupBy("id_municipio", "ds_municipio", "ds_nivel")
        .agg(F.count(F.lit(1)).alias("total_obitos"))
    )


def monthly_load_control_df(adm: DataFrame) -> DataFrame:
    """Admission rows per month of load time ('yyyy-MM'); a NULL load time forms its own group."""
    return adm.groupBy(F.date_format("dt_carga_etl", "yyyy-MM").alias("mes_referencia")).agg(
        F.count(F.lit(1)).alias("registros_processados")
    )


def _benchmark_row(total: DataFrame) -> DataFrame:
    """One row (media_ideal, mensagem) from a one-row frame of (total_cost, weight)."""
    mean = mean_half_up(F.col("total_cost"), F.col("weight"))
    return total.select(mean.alias("media_ideal")).select(
        "media_ideal",
        F.concat(F.lit(BENCHMARK_MESSAGE), F.col("media_ideal").cast("string")).alias("mensagem"),
    )


def benchmark_admission_cost_df(wh: Warehouse, above: float = SERVED_ABOVE) -> DataFrame:
    """Mean admission cost over admissions joined to every snapshot with coverage over `above`.

    Each admission weighs as many times as its municipality has qualifying snapshots; costs are summed
    per municipality first and weighted by that snapshot count.
    """
    served = (
        wh.fato_indicadores_sociais.where(F.col("nu_perc_esgoto_tratado") > above)
        .groupBy("id_municipio")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    per_mun = wh.fato_internacoes.groupBy("id_municipio").agg(
        F.sum("vl_total_internacao").alias("cost"), F.count(F.lit(1)).alias("n")
    )
    total = per_mun.join(served, "id_municipio", "inner").agg(
        F.sum(F.col("cost") * F.col("k")).alias("total_cost"), F.sum(F.col("n") * F.col("k")).alias("weight")
    )
    return _benchmark_row(total)


def served_admissions_aligned(wh: Warehouse, above: float = SERVED_ABOVE) -> DataFrame:
    adm = join_asof(wh.fato_internacoes, wh.fato_indicadores_sociais, "id_tempo_internacao", ("nu_perc_esgoto_tratado",))
    return adm.where(F.col("nu_perc_esgoto_tratado") > above)


def benchmark_admission_cost_aligned_df(wh: Warehouse, above: float = SERVED_ABOVE) -> DataFrame:
    """Mean admission cost, each admission once, where coverage in force at admission is over `above`."""
    total = served_admissions_aligned(wh, above).agg(
        F.sum("vl_total_internacao").alias("total_cost"), F.count(F.lit(1)).alias("weight")
    )
    return _benchmark_row(total)


def register_views_df(wh: Warehouse, tables: tuple[str, ...]) -> DataFrame:
    """Expose the warehouse tables and both views to SQL users as temporary views.

    SQL users then write joins, subqueries and common table expressions over them with `spark.sql`. Returns
    the deaths per sanitation band, found that way.
    """
    spark = wh.spark
    for name in tables:
        wh.table(name).createOrReplaceTempView(name)
    chronic_mortality_by_sanitation_df(wh).createOrReplaceTempView("vw_mortalidade_cronica_saneamento")
    monthly_load_control_df(wh.fato_internacoes).createOrReplaceTempView("vw_controle_carga_mensal")
    return spark.sql(
        """
        WITH deaths AS (SELECT ds_nivel, SUM(total_obitos) AS total_obitos
                        FROM vw_mortalidade_cronica_saneamento GROUP BY ds_nivel),
             loads AS (SELECT SUM(registros_processados) AS registros FROM vw_controle_carga_mensal)
        SELECT d.ds_nivel, d.total_obitos,
               (SELECT registros FROM loads) AS registros_processados,
               d.total_obitos / NULLIF((SELECT SUM(total_obitos) FROM deaths), 0) AS share_of_deaths
        FROM deaths d
        """
    )


def chronic_mortality_by_sanitation(spark: SparkSession, root: str) -> DataFrame:
    return chronic_mortality_by_sanitation_df(Warehouse(spark, root))


def chronic_mortality_by_sanitation_aligned(spark: SparkSession, root: str) -> DataFrame:
    return chronic_mortality_by_sanitation_aligned_df(Warehouse(spark, root))


def monthly_load_control(spark: SparkSession, root: str) -> DataFrame:
    return monthly_load_control_df(Warehouse(spark, root).fato_internacoes)


def benchmark_admission_cost(spark: SparkSession, root: str) -> DataFrame:
    return benchmark_admission_cost_df(Warehouse(spark, root))


def benchmark_admission_cost_aligned(spark: SparkSession, root: str) -> DataFrame:
    return benchmark_admission_cost_aligned_df(Warehouse(spark, root))


def register_views(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    stored = tuple(s.name for s in SPECS.values() if wh.has(s.name))
    return register_views_df(wh, stored)

"""Jobs exposing the warehouse's building blocks: derived columns, filters, joins and lookups.

Each job reads whole tables from a warehouse root and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from sanitas.functions.calendar import build_calendar, day_to_date, day_year
from sanitas.operators import derive
from sanitas.operators.bands import age_band_id, age_group_label, sanitation_band_lookup
from sanitas.operators.joins import (
    join_admission_dates as _join_admission_dates,
    join_dimension as _join_dimension,
    join_disease_hierarchy as _join_disease_hierarchy,
    join_geography as _join_geography,
    join_indicators_all as _join_indicators_all,
)
from sanitas.operators.snapshots import join_asof
from sanitas.sources import extract
from sanitas.sources.warehouse import Warehouse, scan_table as _scan_table, table_path

# Insert time stamped on the extract batch when the caller does not choose one.
DEFAULT_LOAD_TIME = dt.datetime(2026, 1, 1, 0, 0, 0)


def municipality_upper_name(spark: SparkSession, root: str) -> DataFrame:
    mun = Warehouse(spark, root).dim_municipio
    return derive.municipality_upper_name(mun).select("id_municipio", "ds_municipio", "ds_municipio_upper")


def population_density(spark: SparkSession, root: str) -> DataFrame:
    mun = Warehouse(spark, root).dim_municipio
    return derive.with_population_density(mun).select("id_municipio", "nu_densidade_demo")


def filter_chronic_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Admissions of chronic-disease groups that ended in death; NULL flags drop."""
    wh = Warehouse(spark, root)
    adm = wh.fato_internacoes.where(F.col("fl_obito"))
    linked = _join_disease_hierarchy(adm, wh.dim_cid10_categoria, wh.dim_cid10_grupo).where(F.col("fl_doenca_cronica"))
    return linked.select("id_internacao", "id_municipio", "id_cid10_categoria", "vl_total_internacao")


def filter_sewage_coverage_df(ind: DataFrame, above: float = 90, below: float = 50) -> DataFrame:
    """Snapshots strictly over `above` ('served') or strictly under `below` ('low')."""
    cov = F.col("nu_perc_esgoto_tratado")
    return ind.where((cov > above) | (cov < below)).select(
        "id_indicador", "id_municipio", "id_tempo", "nu_perc_esgoto_tratado",
        F.when(cov > above, "served").otherwise("low").alias("cohort"),
    )


def filter_sewage_coverage(spark: SparkSession, root: str) -> DataFrame:
    return filter_sewage_coverage_df(Warehouse(spark, root).fato_indicadores_sociais)


def filter_disease_range_df(adm: DataFrame, categories: DataFrame, lo: str = "A00", hi: str = "B99") -> DataFrame:
    """Admissions whose category code (trimmed, upper-cased) lies in [lo, hi] in character order."""
    code = F.upper(F.trim(F.col("co_categoria")))
    cats = categories.where(code.between(lo, hi)).select(F.col("id_categoria").alias("id_cid10_categoria"), "co_categoria")
    return adm.select("id_internacao", "id_cid10_categoria").join(cats, "id_cid10_categoria", "inner").select(
        "id_internacao", "co_categoria"
    )


def filter_disease_range(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return filter_disease_range_df(wh.fato_internacoes, wh.dim_cid10_categoria)


def filter_recent_years_df(adm: DataFrame, end_year: int = 2024, years: int = 5) -> DataFrame:
    """Admissions of the last `years` whole calendar years up to `end_year`."""
    year = day_year("id_tempo_internacao")
    return adm.where(year.between(end_year - years + 1, end_year)).select("id_internacao", year.cast("int").alias("nu_ano"))


def filter_recent_years(spark: SparkSession, root: str) -> DataFrame:
    return filter_recent_years_df(Warehouse(spark, root).fato_internacoes)


def scan_table(spark: SparkSession, root: str, name: str = "fato_internacoes") -> DataFrame:
    return _scan_table(spark, root, name)


def join_dimension(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    joined = _join_dimension(wh.fato_internacoes.select("id_internacao", "id_municipio"), wh.dim_municipio)
    return joined.select("id_internacao", "id_municipio", "ds_municipio", "id_estado")


def join_disease_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return _join_disease_hierarchy(
        wh.fato_internacoes.select("id_internacao", "id_cid10_categoria"),
        wh.dim_cid10_categoria, wh.dim_cid10_grupo, wh.dim_cid10_capitulo,
    ).select("id_internacao", "co_categoria", "co_grupo", "co_capitulo", "fl_veiculacao_hidrica",
             "fl_doenca_cronica", "fl_infectocontagioso")


def join_geography(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return _join_geography(wh.dim_municipio, wh.dim_estado).select(
        "id_municipio", "ds_municipio", "id_estado", "sg_uf", "ds_estado", "id_regiao", "id_regiao_saude"
    )


def join_indicators_all(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return _join_indicators_all(wh.fato_internacoes.select("id_internacao", "id_municipio"), wh.fato_indicadores_sociais).select(
        "id_internacao", "id_indicador", "nu_perc_esgoto_tratado", "id_nivel_saneamento"
    )


def join_indicators_asof(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    adm = wh.fato_internacoes.select("id_internacao", "id_municipio", "id_tempo_internacao")
    out = join_asof(
        adm, wh.fato_indicadores_sociais, "id_tempo_internacao",
        ("id_indicador", "nu_perc_esgoto_tratado", "id_nivel_saneamento"), snapshot_day="id_tempo",
    )
    return out.select("id_internacao", "id_indicador", "id_tempo", "nu_perc_esgoto_tratado", "id_nivel_saneamento")


def resolve_municipality(spark: SparkSession, root: str) -> DataFrame:
    raw = extract.read_extract(spark, table_path(root, "extrato_internacoes"))
    return extract.resolve_municipality_codes(raw, Warehouse(spark, root).dim_municipio)


def classify_disease_code(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    raw = extract.read_extract(spark, table_path(root, "extrato_internacoes"))
    return extract.classify_disease_code(raw, wh.dim_cid10_grupo, wh.dim_cid10_capitulo)


def assign_age_band(spark: SparkSession, root: str) -> DataFrame:
    p = Warehouse(spark, root).dim_paciente
    return p.select("id_paciente", "nu_idade_anos", age_band_id("nu_idade_anos").alias("band_id"),
                    age_group_label("nu_idade_anos").alias("age_group"))


def assign_sanitation_band(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    ind = wh.fato_indicadores_sociais.select("id_indicador", "nu_perc_esgoto_tratado")
    lookup = sanitation_band_lookup(ind, "nu_perc_esgoto_tratado", wh.dim_nivel_saneamento)
    return ind.join(lookup, "nu_perc_esgoto_tratado", "left").select("id_indicador", "id_nivel_saneamento", "ds_nivel")


def join_admission_dates(spark: SparkSession, root: str) -> DataFrame:
    adm = Warehouse(spark, root).fato_internacoes.select("id_internacao", "id_tempo_internacao", "id_tempo_alta")
    return _join_admission_dates(adm).select("id_internacao", "dt_internacao", "dt_alta", "nu_ano", "nu_mes")


def enrich_admissions_df(wh: Warehouse) -> DataFrame:
    """One wide row per admission with every supplied dimension attached through left joins."""
    from sanitas.plans.reports import join_band_at_admission

    adm = wh.fato_internacoes.select(
        "id_internacao", "id_municipio", "id_cid10_categoria", "id_paciente", "id_desfecho", "id_tempo_internacao",
        "vl_total_internacao", "fl_obito",
    )
    mun = wh.dim_municipio.select("id_municipio", "ds_municipio", "id_estado")
    cats = wh.dim_cid10_categoria.select(F.col("id_categoria").alias("id_cid10_categoria"), "co_categoria", "id_grupo")
    grps = wh.dim_cid10_grupo.select("id_grupo", "co_grupo", "id_capitulo")
    chaps = wh.dim_cid10_capitulo.select("id_capitulo", "co_capitulo")
    # One small table at a time: Spark takes a join of dimensions for as large as their product.
    out = (
        adm.join(mun, "id_municipio", "left")
        .join(wh.dim_estado.select("id_estado", "sg_uf"), "id_estado", "left")
        .join(cats, "id_cid10_categoria", "left")
        .join(grps, "id_grupo", "left")
        .join(chaps, "id_capitulo", "left")
        .join(wh.dim_paciente.select("id_paciente", "nu_idade_anos", "ds_sexo"), "id_paciente", "left")
        .join(wh.dim_desfecho_internacao.select("id_desfecho", "ds_desfecho"), "id_desfecho", "left")
        .withColumn("dt_internacao", day_to_date("id_tempo_internacao"))
    )
    out = join_band_at_admission(out, wh)
    return out.select(
        "id_internacao", "ds_municipio", "sg_uf", "co_categoria", "co_grupo", "co_capitulo", "nu_idade_anos",
        "ds_sexo", "ds_desfecho", "dt_internacao", "nu_perc_esgoto_tratado", "ds_nivel", "vl_total_internacao",
        "fl_obito",
    )


def enrich_admissions(spark: SparkSession, root: str) -> DataFrame:
    return enrich_admissions_df(Warehouse(spark, root))


def build_patient_profiles(spark: SparkSession, root: str) -> DataFrame:
    raw = extract.read_extract(spark, table_path(root, "extrato_internacoes"))
    return extract.build_patient_profiles(raw)


def ingested_extract(spark: SparkSession, root: str, keep_raw: bool = False) -> DataFrame:
    """The warehouse's extract, typed and resolved against the stored dimensions."""
    wh = Warehouse(spark, root)
    raw = extract.read_extract(spark, table_path(root, "extrato_internacoes"))
    return extract.ingest_admissions(raw, wh.dim_cid10_categoria, wh.dim_municipio, wh.dim_desfecho_internacao, keep_raw)


def ingest_admissions(spark: SparkSession, root: str) -> DataFrame:
    return ingested_extract(spark, root)


def apply_defaults(spark: SparkSession, root: str) -> DataFrame:
    return derive.apply_defaults(ingested_extract(spark, root), "fato_internacoes")


def stamp_audit_columns(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    return derive.stamp_audit_columns(ingested_extract(spark, root), "fato_internacoes", now)


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    stored = Warehouse(spark, root).fato_internacoes
    return derive.assign_surrogate_keys(ingested_extract(spark, root), derive.max_key(stored, "id_internacao"), "id_internacao")


def admission_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The calendar dimension spanning every admission and discharge day key of the fact (within 1..4018).

    The span comes from one aggregate over the fact; the days themselves are generated on the
    executors.
    """
    adm = Warehouse(spark, root).fato_internacoes
    span = adm.selectExpr(
        "least(min(id_tempo_internacao), min(id_tempo_alta)) AS lo", "greatest(max(id_tempo_internacao), max(id_tempo_alta)) AS hi"
    ).first()
    if span.lo is None:
        return build_calendar(spark, 1, 0)
    return build_calendar(spark, max(int(span.lo), 1), min(int(span.hi), 4018))

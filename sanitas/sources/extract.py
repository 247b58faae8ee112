"""The raw admission extract: typing its text and resolving its codes to warehouse keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sanitas.functions.calendar import date_to_day
from sanitas.functions.text import (
    clean,
    compact_date,
    disease_code3,
    integer_text,
    money_text,
    municipality_code_kind,
    strip,
)
from sanitas.operators.bands import age_band_id, classify_codes
from sanitas.schema import EXTRATO_INTERNACOES

INGEST_COLUMNS = (
    "co_aih", "id_cid10_categoria", "id_municipio", "id_tempo_internacao", "id_tempo_alta", "nu_idade_anos",
    "ds_sexo", "vl_total_internacao", "nu_dias_permanencia", "nu_dias_uti", "id_desfecho", "fl_obito",
)


def read_extract(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read an extract with its declared all-text schema (Parquet or delimited text)."""
    reader = spark.read.schema(EXTRATO_INTERNACOES.ddl)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.options(**options).format(fmt).load(path)


def unique_lookup(df: DataFrame, code: str, key: str, *extra: str) -> DataFrame:
    """One row per business code: the lowest surrogate key wins when a code repeats."""
    best = F.min(F.struct(F.col(key), *[F.col(c) for c in extra]))
    return df.where(F.col(code).isNotNull()).groupBy(code).agg(best.alias("_m")).select(
        code, F.col(f"_m.{key}").alias(key), *[F.col(f"_m.{c}").alias(c) for c in extra]
    )


def municipality_lookup(mun: DataFrame) -> DataFrame:
    """(code_kind, code, id_municipio) for both official codes, one id per code."""
    six = unique_lookup(mun, "co_ibge_6", "id_municipio").select(
        F.lit("ibge6").alias("code_kind"), F.col("co_ibge_6").alias("code"), "id_municipio"
    )
    seven = unique_lookup(mun, "co_ibge_7", "id_municipio").select(
        F.lit("ibge7").alias("code_kind"), F.col("co_ibge_7").alias("code"), "id_municipio"
    )
    return six.unionByName(seven)


def resolve_municipality(df: DataFrame, code_col: str, mun: DataFrame, out_col: str = "id_municipio") -> DataFrame:
    """Link a raw municipality code (six or seven digits after trimming) to its id; unmatched stays."""
    lookup = municipality_lookup(mun).select(
        F.col("code_kind").alias("_m_kind"), F.col("code").alias("_m_code"), F.col("id_municipio").alias(out_col)
    )
    kind = municipality_code_kind(code_col)
    keyed = df.withColumn("_kind", kind).withColumn(
        "_code", F.when(F.col("_kind").isNotNull(), strip(code_col).cast("bigint"))
    )
    cond = (F.col("_kind") == F.col("_m_kind")) & (F.col("_code") == F.col("_m_code"))
    return keyed.join(lookup, cond, "left").drop("_m_kind", "_m_code", "_code")


def ingest_admissions(raw: DataFrame, categories: DataFrame, mun: DataFrame, outcomes: DataFrame, keep_raw: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Type the raw extract and resolve its codes; one row per extract line, repeats kept.

    Unresolvable codes give NULL keys and never drop a line, so validation can report them. With
    `keep_raw`, the helper columns `_disease_text` and `_outcome_text` (the cleaned raw codes) stay
    for the foreign-key rules of the quarantine step; `carry` names raw columns to keep as they are.
    """
    typed = raw.select(
        clean("aih").alias("co_aih"),
        disease_code3("disease_code").alias("_code3"),
        clean("disease_code").alias("_disease_text"),
        F.col("municipality_code"),
        date_to_day(compact_date("admission_date")).alias("id_tempo_internacao"),
        date_to_day(compact_date("discharge_date")).alias("id_tempo_alta"),
        integer_text("age").alias("nu_idade_anos"),
        F.upper(clean("sex")).alias("ds_sexo"),
        money_text("total_cost").alias("vl_total_internacao"),
        integer_text("stay_days").alias("nu_dias_permanencia"),
        integer_text("icu_days").alias("nu_dias_uti"),
        clean("outcome_code").alias("_outcome_text"),
        integer_text("outcome_code", "int").alias("_outcome_code"),
        *carry,
    )
    cat = unique_lookup(categories, "co_categoria", "id_categoria").select(
        F.col("co_categoria").alias("_c_code"), F.col("id_categoria").alias("id_cid10_categoria")
    )
    out = unique_lookup(outcomes, "co_desfecho", "id_desfecho", "fl_obito").select(
        F.col("co_desfecho").cast("int").alias("_o_code"), "id_desfecho", "fl_obito"
    )
    resolved = (
        typed.join(cat, F.col("_code3") == F.col("_c_code"), "left")
        .join(out, F.col("_outcome_code") == F.col("_o_code"), "left")
    )
    resolved = resolve_municipality(resolved, "municipality_code", mun)
    cols = list(INGEST_COLUMNS) + list(carry) + (["_disease_text", "_outcome_text"] if keep_raw else [])
    return resolved.select(*cols)


def classify_disease_code(raw: DataFrame, groups: DataFrame, chapters: DataFrame) -> DataFrame:
    """Group and chapter whose inclusive code ranges hold each distinct raw disease code."""
    codes = (
        raw.select("disease_code").where(F.col("disease_code").isNotNull()).distinct()
        .withColumn("code3", disease_code3("disease_code"))
    )
    g = classify_codes(codes, "code3", groups, "id_grupo", "id_grupo")
    c = classify_codes(codes, "code3", chapters, "id_capitulo", "id_capitulo")
    return codes.join(g, "code3", "left").join(c, "code3", "left").select(
        "disease_code", "code3", "id_grupo", "id_capitulo"
    )


def resolve_municipality_codes(raw: DataFrame, mun: DataFrame) -> DataFrame:
    """Each distinct raw municipality code with its kind and id (NULL when unmatched)."""
    codes = raw.select("municipality_code").where(F.col("municipality_code").isNotNull()).distinct()
    return resolve_municipality(codes, "municipality_code", mun).select(
        "municipality_code", F.col("_kind").alias("code_kind"), "id_municipio"
    )


def build_patient_profiles(raw: DataFrame) -> DataFrame:
    """Distinct demographic profiles of the extract with their age band and line count.

    No patient identifier exists, so a profile is (age, sex, race, schooling) with NULL equal to NULL.
    Lines without an integer age are left out. The count is a partial aggregate, safe under skew.
    """
    typed = raw.select(
        integer_text("age").alias("nu_idade_anos"),
        F.upper(clean("sex")).alias("ds_sexo"),
        clean("race").alias("ds_raca_cor"),
        clean("schooling").alias("ds_escolaridade"),
    ).where(F.col("nu_idade_anos").isNotNull())
    return (
        typed.groupBy("nu_idade_anos", "ds_sexo", "ds_raca_cor", "ds_escolaridade")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(
            "nu_idade_anos", "ds_sexo", "ds_raca_cor", "ds_escolaridade",
            age_band_id("nu_idade_anos").alias("id_faixa_etaria"), "lines",
        )
    )

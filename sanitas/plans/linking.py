"""Raw lines that need links to stored tables: patients and hospitals of admissions, places of investments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sanitas.functions.calendar import date_to_day
from sanitas.functions.text import clean, compact_date, money_text
from sanitas.operators.quality import failed_rules_column
from sanitas.plans.links import LINK_SOURCES, LINKS, PROFILE, attach_links
from sanitas.plans.loading import admission_batch_rules
from sanitas.schema import spec
from sanitas.session import result_dir, settle
from sanitas.sources.extract import ingest_admissions, read_extract, resolve_municipality
from sanitas.sources.sinks import write_table
from sanitas.sources.warehouse import Warehouse, table_path


def link_admissions(raw: DataFrame, wh: Warehouse, target: str) -> DataFrame:
    """Accepted extract lines with the ids of their patient profile, facility, procedure and bed type.

    Profiles that no stored patient has are added to the patient table, which is written under `target` with
    the linked lines.
    """
    typed = ingest_admissions(raw, wh.dim_cid10_categoria, wh.dim_municipio, wh.dim_desfecho_internacao, keep_raw=True, carry=LINK_SOURCES)
    accepted = typed.where(F.size(failed_rules_column(admission_batch_rules())) == 0).select(
        "co_aih", "id_municipio", "id_tempo_internacao", "vl_total_internacao", "nu_idade_anos", "ds_sexo", *LINK_SOURCES
    )
    linked, added = attach_links(accepted, wh, wh.dim_paciente)
    write_table(wh.dim_paciente.unionByName(added), table_path(target, "dim_paciente"))
    write_table(linked.select(
        "co_aih", "id_municipio", "id_tempo_internacao", "vl_total_internacao", *PROFILE, "perfil_novo", *LINKS
    ), f"{target}/linked_admissions")
    return raw.sparkSession.read.parquet(f"{target}/linked_admissions")


def load_investments(raw: DataFrame, municipalities: DataFrame, target: str) -> DataFrame:
    """Raw investment lines at the grain of the investment table; unusable lines go to quarantine with reasons."""
    placed = resolve_municipality(raw, "municipality_code", municipalities)
    typed = settle(placed.select(
        *raw.columns, "id_municipio", date_to_day(compact_date("investment_date")).alias("id_tempo"),
        clean("investment_type").alias("ds_tipo_investimento"), money_text("amount", "decimal(15,2)").alias("vl_investimento"),
    ).withColumn("failed_rules", failed_rules_column([
        *[(f"not_null:{c}", f"{c} IS NULL") for c in ("id_municipio", "id_tempo", "ds_tipo_investimento", "vl_investimento")],
        ("range:vl_investimento", "vl_investimento < 0 OR startswith(trim(amount), '-')"),
    ])))
    write_table(typed.where("size(failed_rules) > 0").select(*raw.columns, "failed_rules"), f"{target}/quarantine")
    write_table(typed.where("size(failed_rules) = 0").groupBy("id_municipio", "id_tempo", "ds_tipo_investimento").agg(
        F.sum("vl_investimento").cast("decimal(15,2)").alias("vl_investimento"), F.count("*").alias("lines")
    ), f"{target}/dim_investimento_infraestrutura")
    return raw.sparkSession.read.parquet(f"{target}/dim_investimento_infraestrutura")


def link_new_admissions(spark: SparkSession, root: str) -> DataFrame:
    raw = read_extract(spark, table_path(root, "extrato_internacoes"))
    return link_admissions(raw, Warehouse(spark, root), result_dir(spark, "link_new_admissions"))


def ingest_investments(spark: SparkSession, root: str) -> DataFrame:
    raw = spark.read.schema(spec("extrato_investimentos").ddl).parquet(table_path(root, "extrato_investimentos"))
    return load_investments(raw, Warehouse(spark, root).dim_municipio, result_dir(spark, "ingest_investments"))

"""A whole warehouse from raw lists and files, and a report per state from the tables it wrote."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from sanitas.operators.derive import assign_surrogate_keys
from sanitas.operators.snapshots import join_asof
from sanitas.plans.linking import load_investments
from sanitas.plans.loading import quarantine_batch, register_admissions_df, validate_admissions
from sanitas.sources.extract import ingest_admissions
from sanitas.sources.reference_lists import ingest_social_indicators, load_disease_codes, load_geography
from sanitas.sources.sinks import conform, write_table
from sanitas.sources.warehouse import Warehouse, table_path

LOW_COVERAGE = 50


def load_from_lists(
    geography: DataFrame, disease_lists: tuple[DataFrame, DataFrame, DataFrame], outcomes: DataFrame, indicators: DataFrame,
    extract: DataFrame, investments: DataFrame, target: str, load_time: dt.datetime,
) -> Warehouse:
    """Write geography, disease, outcome, indicator, investment and admission tables with new ids under `target`.

    Parents are written before the tables that refer to them. Lines that can't be used go to quarantine with
    the reasons.
    """
    municipalities = load_geography(geography, target)
    categories = load_disease_codes(*disease_lists, target)["categories"]
    write_table(conform(outcomes, "dim_desfecho_internacao"), table_path(target, "dim_desfecho_internacao"))
    ingest_social_indicators(indicators, municipalities, None, target, load_time)
    invested = assign_surrogate_keys(load_investments(investments, municipalities, f"{target}/_staging"), 0, "id_investimento")
    write_table(conform(invested, "dim_investimento_infraestrutura"), table_path(target, "dim_investimento_infraestrutura"))
    typed = ingest_admissions(extract, categories, municipalities, outcomes, keep_raw=True)
    accepted, _ = quarantine_batch(validate_admissions(typed), f"{target}/_staging/accepted", f"{target}/_quarantine/fato_internacoes")
    admissions = conform(register_admissions_df(accepted, 0, outcomes, load_time), "fato_internacoes")
    write_table(admissions, table_path(target, "fato_internacoes"), ("ds_competencia",), ("id_municipio", "id_tempo_internacao"))
    return Warehouse(geography.sparkSession, target)


def state_overview(wh: Warehouse) -> DataFrame:
    """Per state with a municipality: municipalities, snapshots, admissions and their cost, what waterborne
    diseases cost while under half of the sewage was treated, and investment; 0 where nothing applies."""
    waterborne = wh.dim_cid10_categoria.join(wh.dim_cid10_grupo.where("fl_veiculacao_hidrica"), "id_grupo").select(
        F.col("id_categoria").alias("id_cid10_categoria"), F.lit(True).alias("waterborne")
    )
    stays = join_asof(
        wh.fato_internacoes.join(waterborne, "id_cid10_categoria", "left"), wh.fato_indicadores_sociais,
        "id_tempo_internacao", ("nu_perc_esgoto_tratado",),
    )
    low = F.col("waterborne") & (F.col("nu_perc_esgoto_tratado") < LOW_COVERAGE)
    by_place = [
        wh.fato_indicadores_sociais.groupBy("id_municipio").agg(F.count("*").alias("snapshots")),
        stays.groupBy("id_municipio").agg(
            F.count("*").alias("admissions"), F.sum("vl_total_internacao").alias("total_cost"),
            F.sum(F.when(low, F.col("vl_total_internacao"))).alias("waterborne_low_cost"),
        ),
        wh.dim_investimento_infraestrutura.groupBy("id_municipio").agg(F.sum("vl_investimento").alias("investment")),
    ]
    places = wh.dim_municipio.join(wh.dim_estado, "id_estado").select("id_municipio", "sg_uf")
    for totals in by_place:
        places = places.join(totals, "id_municipio", "left")
    types = {
        "snapshots": "bigint", "admissions": "bigint", "total_cost": "decimal(22,2)", "waterborne_low_cost": "decimal(22,2)",
        "investment": "decimal(25,2)",
    }
    return places.groupBy("sg_uf").agg(
        F.count("*").alias("municipalities"), *[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in types.items()]
    )

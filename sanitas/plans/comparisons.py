"""Fair comparisons: hospitals with like patients, municipalities with themselves, stays with stays still going on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sanitas.functions.calendar import day_year
from sanitas.operators.bands import age_band_id
from sanitas.operators.derive import sync_death_flag
from sanitas.operators.joins import join_disease_hierarchy
from sanitas.operators.snapshots import join_asof
from sanitas.plans.questions import LOW_BELOW, SERVED_ABOVE
from sanitas.session import settle
from sanitas.sources.warehouse import Warehouse

#: Stands for an unknown disease chapter or age band, which counts as a value of its own.
UNKNOWN = -1
RATE_PER = 10_000


def compare_hospitals_df(wh: Warehouse) -> DataFrame:
    """Deaths per hospital against those expected for its mix of patients, and cost against reference prices.

    A patient is expected to die as often as all alike patients (same disease chapter and age band) of all
    hospitals together. Admissions are first counted per hospital, chapter and band.
    """
    chapters = wh.dim_cid10_categoria.select(F.col("id_categoria").alias("id_cid10_categoria"), "id_grupo").join(
        wh.dim_cid10_grupo.select("id_grupo", "id_capitulo"), "id_grupo"
    ).select("id_cid10_categoria", "id_capitulo")
    bands = wh.dim_paciente.select("id_paciente", age_band_id("nu_idade_anos").alias("band"))
    prices = wh.dim_procedimento.select("id_procedimento", F.col("vl_referencia_sus").alias("price"))
    adm = wh.fato_internacoes.where("id_estabelecimento IS NOT NULL").select(
        "id_estabelecimento", "id_cid10_categoria", "id_paciente", "id_procedimento", "fl_obito", "vl_total_internacao"
    ).join(chapters, "id_cid10_categoria", "left").join(bands, "id_paciente", "left").join(prices, "id_procedimento", "left")
    alike = [F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in ("id_capitulo", "band")]
    cells = settle(adm.groupBy("id_estabelecimento", *alike).agg(
        F.count("*").alias("n"), F.count_if("fl_obito").alias("died"), F.count("price").alias("priced"),
        F.sum(F.col("vl_total_internacao") - F.col("price")).alias("excess"),
    ))
    rates = cells.groupBy("id_capitulo", "band").agg((F.sum("died") / F.sum("n")).alias("rate"))
    names = wh.dim_estabelecimento_saude.select("id_estabelecimento", "ds_estabelecimento")
    totals = cells.join(rates, ["id_capitulo", "band"]).groupBy("id_estabelecimento").agg(
        F.sum("n").alias("admissions"), F.sum("died").alias("deaths"), F.sum(F.col("n") * F.col("rate")).alias("expected_deaths"),
        F.sum("priced").alias("priced_admissions"), F.coalesce(F.sum("excess"), F.lit(0)).cast("decimal(22,2)").alias("excess_cost"),
    )
    return totals.join(names, "id_estabelecimento", "left").select(
        "id_estabelecimento", "ds_estabelecimento", "admissions", "deaths", "expected_deaths",
        F.try_divide("deaths", "expected_deaths").alias("death_ratio"), "priced_admissions", "excess_cost",
    )


def stay_outcomes_by_day_df(wh: Warehouse, below: float = LOW_BELOW, above: float = SERVED_ABOVE) -> DataFrame:
    """How likely chronic patients are to have died, gone home or been transferred by each day of stay, per cohort.

    The ways to leave compete: each takes its part of those still in hospital. Stays whose end is unknown count as
    present up to their last known day. The running sums go over one row per day of stay.
    """
    outcomes = wh.dim_desfecho_internacao
    stays = wh.fato_internacoes.where("nu_dias_permanencia >= 0").select(
        "id_cid10_categoria", "id_municipio", "id_tempo_internacao", "nu_dias_permanencia", "id_desfecho", "fl_obito"
    )
    chronic = join_disease_hierarchy(sync_death_flag(stays, outcomes), wh.dim_cid10_categoria, wh.dim_cid10_grupo).where("fl_doenca_cronica")
    placed = join_asof(chronic, wh.fato_indicadores_sociais, "id_tempo_internacao", ("nu_perc_esgoto_tratado",)).where(
        "nu_perc_esgoto_tratado IS NOT NULL"
    ).join(outcomes.select("id_desfecho", "fl_transferencia", "fl_alta"), "id_desfecho", "left")
    cover = F.col("nu_perc_esgoto_tratado")
    end = F.when(F.col("fl_obito"), "death").when(F.col("fl_transferencia"), "transfer").when(F.col("fl_alta"), "discharge")
    days = placed.groupBy(
        F.when(cover < below, "low").when(cover > above, "served").otherwise("mid").alias("cohort"), F.col("nu_dias_permanencia").cast("int").alias("day")
    ).agg(F.count("*").alias("n"), *[F.count_if(end == e).alias(f"{e}s") for e in ("death", "transfer", "discharge")])
    by_day = Window.partitionBy("cohort").orderBy("day")
    left = days.withColumn("at_risk", F.sum("n").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    # Nobody stays longer once all of a day have left, so the logarithm of 0 is never part of a later share.
    staying = F.ln(1 - (F.col("deaths") + F.col("transfers") + F.col("discharges")) / F.col("at_risk"))
    share = left.withColumn("share", F.exp(F.coalesce(F.sum(staying).over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))))
    return share.select("cohort", "day", "at_risk", "deaths", "transfers", "discharges", *[
        F.sum(F.col("share") * F.col(f"{e}s") / F.col("at_risk")).over(by_day).alias(f"p_{e}") for e in ("death", "transfer", "discharge")
    ])


def investment_effect_df(wh: Warehouse) -> DataFrame:
    """How waterborne admissions per 10,000 inhabitants follow a municipality's own earlier investment per inhabitant.

    Every municipality has a cell for each year, so taking out its mean and that of the year leaves what neither
    lasting differences between places nor nationwide changes explain. Errors may go together within a municipality.
    """
    counted = join_disease_hierarchy(
        wh.fato_internacoes.select("id_cid10_categoria", "id_municipio", "id_tempo_internacao"), wh.dim_cid10_categoria, wh.dim_cid10_grupo
    ).where("fl_veiculacao_hidrica").groupBy("id_municipio", day_year("id_tempo_internacao").alias("year")).agg(F.count("*").alias("n"))
    span = wh.fato_internacoes.agg(F.min("id_tempo_internacao").alias("lo"), F.max("id_tempo_internacao").alias("hi"))
    years = span.where("lo IS NOT NULL").select(F.explode(F.sequence(day_year("lo"), day_year("hi"))).alias("year"))
    cells = wh.dim_municipio.where("nu_populacao > 0").select("id_municipio", F.col("nu_populacao").cast("double").alias("people")).crossJoin(F.broadcast(years))
    spent = wh.dim_investimento_infraestrutura.groupBy("id_municipio", day_year("id_tempo").alias("spent_in")).agg(F.sum("vl_investimento").alias("amount"))
    before = cells.select("id_municipio", "year").join(spent, "id_municipio").where("spent_in < year").groupBy("id_municipio", "year").agg(
        F.sum("amount").cast("double").alias("invested")
    )
    keys = ["id_municipio", "year"]
    table = settle(cells.join(counted, keys, "left").join(before, keys, "left").select(
        *keys, (F.coalesce("n", F.lit(0)) * RATE_PER / F.col("people")).alias("y"), (F.coalesce("invested", F.lit(0.0)) / F.col("people")).alias("x")
    ))
    means = lambda tag, *by: table.groupBy(*by).agg(F.avg("x").alias(f"x_{tag}"), F.avg("y").alias(f"y_{tag}"))
    within = settle(table.join(means("place", "id_municipio"), "id_municipio").join(F.broadcast(means("year", "year")), "year").crossJoin(
        F.broadcast(means("all"))
    ).selectExpr("id_municipio", "x", "y", "x - x_place - x_year + x_all AS u", "y - y_place - y_year + y_all AS v"))
    # What rounding leaves of an x without any variation is no variation.
    fit = within.agg(
        F.expr("if(sum(u * u) > 1e-20 * sum(x * x), sum(u * u), NULL)").alias("uu"), F.sum(F.expr("u * v")).alias("uv"), F.regr_slope("y", "x").alias("plain_effect"),
        F.count("*").alias("cells"),
    ).withColumn("effect", F.try_divide("uv", "uu"))
    scores = within.crossJoin(F.broadcast(fit.select("effect"))).groupBy("id_municipio").agg(F.sum(F.expr("u * (v - effect * u)")).alias("s"))
    return fit.crossJoin(scores.agg(F.count("*").alias("municipalities"), F.sqrt(F.sum(F.col("s") * F.col("s"))).alias("spread"))).select(
        "cells", "municipalities", "effect", F.try_divide("spread", "uu").alias("std_error"), "plain_effect"
    )


def compare_hospitals(spark: SparkSession, root: str) -> DataFrame:
    return compare_hospitals_df(Warehouse(spark, root))


def stay_outcomes_by_day(spark: SparkSession, root: str) -> DataFrame:
    return stay_outcomes_by_day_df(Warehouse(spark, root))


def investment_effect(spark: SparkSession, root: str) -> DataFrame:
    return investment_effect_df(Warehouse(spark, root))

"""Where a limited sanitation budget avoids most hospital cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sanitas.operators.joins import join_disease_hierarchy
from sanitas.operators.snapshots import merge_snapshots
from sanitas.plans.questions import LOW_BELOW
from sanitas.session import settle, shared_dir
from sanitas.sources.warehouse import Warehouse

#: Cost of one more percentage point of sewage treatment per inhabitant.
PRICE = 100
BUDGET_SHARE = 0.25


def investment_candidates(wh: Warehouse, below: float = LOW_BELOW, price: float = PRICE) -> DataFrame:
    """Poorly served municipalities under their state's mean coverage: what closing the gap costs and may avoid."""
    usable = merge_snapshots(wh.fato_indicadores_sociais).where("nu_perc_esgoto_tratado IS NOT NULL AND nu_populacao > 0")
    latest = usable.groupBy("id_municipio").agg(F.max_by(F.struct("nu_perc_esgoto_tratado", "nu_populacao"), "id_tempo").alias("s"))
    places = wh.dim_municipio.select("id_municipio", "id_estado").join(wh.dim_estado.select("id_estado", "sg_uf"), "id_estado")
    covered = latest.join(places, "id_municipio").select(
        "id_municipio", "sg_uf", F.col("s.nu_perc_esgoto_tratado").cast("double").alias("coverage"), F.col("s.nu_populacao").alias("people")
    )
    means = covered.groupBy("sg_uf").agg(F.avg("coverage").alias("state_mean"))
    spent = join_disease_hierarchy(
        wh.fato_internacoes.select("id_cid10_categoria", "id_municipio", "vl_total_internacao"), wh.dim_cid10_categoria, wh.dim_cid10_grupo
    ).where("fl_veiculacao_hidrica").groupBy("id_municipio").agg(F.sum("vl_total_internacao").cast("double").alias("spent"))
    gaps = covered.join(means, "sg_uf").where((F.col("coverage") < below) & (F.col("coverage") < F.col("state_mean")))
    return gaps.join(spent, "id_municipio", "left").withColumn("gap", F.col("state_mean") - F.col("coverage")).select(
        "id_municipio", "sg_uf", "gap", (F.col("gap") * F.col("people") * price).alias("cost"),
        (F.coalesce("spent", F.lit(0.0)) * F.col("gap") / (100 - F.col("coverage"))).alias("avoided_cost"),
    )


def choose_within_budget(candidates: DataFrame, share: float = BUDGET_SHARE) -> DataFrame:
    """The candidates that avoid most per unit of cost, as long as `share` of all candidates' cost pays for them.

    The first one too dear ends the choice, so at most its own avoided cost separates it from the best possible
    one. Candidates are dealt out by rank, and each part adds to the running cost of those before it, so none
    has to hold them all. Nobody is chosen who avoids nothing.
    """
    shared_dir(candidates.sparkSession)
    ranked = candidates.withColumn("worth", F.col("avoided_cost") / F.col("cost"))
    dealt = settle(ranked.repartitionByRange(F.desc("worth"), "id_municipio").withColumn("part", F.spark_partition_id()))
    useful = dealt.where("worth > 0")
    totals = useful.groupBy("part").agg(F.sum("cost").alias("part_cost"))
    before = totals.withColumn("before", F.coalesce(F.sum("part_cost").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    within = Window.partitionBy("part").orderBy(F.desc("worth"), "id_municipio").rowsBetween(Window.unboundedPreceding, 0)
    budget = dealt.agg((F.sum("cost") * share).alias("budget"))
    return useful.join(F.broadcast(before), "part").crossJoin(F.broadcast(budget)).withColumn(
        "running", F.col("before") + F.sum("cost").over(within)
    ).where("running <= budget").select(*candidates.columns)


def allocate_investment(spark: SparkSession, root: str) -> DataFrame:
    return choose_within_budget(investment_candidates(Warehouse(spark, root)))

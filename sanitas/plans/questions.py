"""The analytical questions: cost, stay, mortality and savings against sewage coverage.

Coverage always means the treated-sewage percentage of the snapshot in force at admission (the latest
snapshot of the municipality dated on or before the admission day); admissions without one are left out
of coverage-based figures. Thresholds are parameters: under 50% is poorly served, over 90% well served.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sanitas.functions.numeric import mean_half_up, safe_ratio
from sanitas.operators.joins import join_disease_hierarchy
from sanitas.operators.snapshots import join_asof, merge_snapshots
from sanitas.sources.warehouse import Warehouse

LOW_BELOW = 50
SERVED_ABOVE = 90


def _with_coverage(adm: DataFrame, wh: Warehouse, columns=("id_indicador", "nu_perc_esgoto_tratado")) -> DataFrame:
    return join_asof(adm, wh.fato_indicadores_sociais, "id_tempo_internacao", columns)


def waterborne_cost_low_sanitation_df(wh: Warehouse, below: float = LOW_BELOW) -> DataFrame:
    """Admissions, places and total cost of waterborne disease where coverage at admission is under `below`."""
    adm = join_disease_hierarchy(
        wh.fato_internacoes.select("id_cid10_categoria", "id_municipio", "id_tempo_internacao", "vl_total_internacao"),
        wh.dim_cid10_categoria, wh.dim_cid10_grupo,
    ).where(F.col("fl_veiculacao_hidrica"))
    low = _with_coverage(adm, wh).where(F.col("nu_perc_esgoto_tratado") < below)
    return low.agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_distinct("id_municipio").alias("municipalities"),
        F.sum("vl_total_internacao").cast("decimal(22,2)").alias("total_cost"),
    )


def pediatric_cells(wh: Warehouse, max_age: int = 12) -> DataFrame:
    """Mean `stay` at ages 0..max_age and `lack` of coverage (100 - coverage) per municipality and snapshot."""
    children = wh.dim_paciente.where(F.col("nu_idade_anos").between(0, max_age)).select("id_paciente")
    adm = wh.fato_internacoes.where(F.col("nu_dias_permanencia").isNotNull()).join(children, "id_paciente", "left_semi")
    adm = _with_coverage(adm, wh).where(F.col("nu_perc_esgoto_tratado").isNotNull())
    return adm.groupBy("id_municipio", "id_indicador").agg(
        F.avg(F.col("nu_dias_permanencia").cast("double")).alias("stay"),
        F.first("nu_perc_esgoto_tratado").alias("coverage"),
        F.count(F.lit(1)).alias("n"),
    ).withColumn("lack", 100 - F.col("coverage").cast("double"))


def pediatric_stay_correlation_df(wh: Warehouse, max_age: int = 12) -> DataFrame:
    """Pearson r over cells (municipality, snapshot) between mean stay at ages 0..max_age and 100 - coverage."""
    cells = pediatric_cells(wh, max_age)
    r = F.try_divide(
        F.covar_samp("stay", "lack"), F.stddev_samp("stay") * F.stddev_samp("lack")
    )
    return cells.agg(
        F.count(F.lit(1)).alias("cells"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("admissions"),
        F.when(F.count(F.lit(1)) >= 2, r).alias("pearson_r"),
    )


def top_infectious_spend_df(wh: Warehouse, k: int = 10, rank_by: str = "ratio") -> DataFrame:
    """Top-k municipalities by infectious-disease spend per inhabitant over investment per inhabitant.

    Both facts are summed per municipality before they meet the municipality table, so the join and
    the final top-k run over one row per place. Ties go to the lower id.
    """
    infectious = join_disease_hierarchy(
        wh.fato_internacoes.select("id_cid10_categoria", "id_municipio", "vl_total_internacao"),
        wh.dim_cid10_categoria, wh.dim_cid10_grupo, wh.dim_cid10_capitulo,
    ).where(F.col("fl_infectocontagioso"))
    spend = infectious.groupBy("id_municipio").agg(F.sum("vl_total_internacao").alias("spend"))
    invest = wh.dim_investimento_infraestrutura.groupBy("id_municipio").agg(F.sum("vl_investimento").alias("investment"))
    base = (
        wh.dim_municipio.select("id_municipio", "ds_municipio", "nu_populacao")
        .join(spend, "id_municipio", "left")
        .join(invest, "id_municipio", "left")
        .select(
            "id_municipio", "ds_municipio",
            safe_ratio(F.coalesce(F.col("spend"), F.lit(0)), F.col("nu_populacao")).alias("spend_per_capita"),
            safe_ratio(F.col("investment"), F.col("nu_populacao")).alias("investment_per_capita"),
        )
        .withColumn("ratio", F.try_divide(F.col("spend_per_capita"), F.col("investment_per_capita")))
        .where(F.col("ratio").isNotNull() & (F.col("investment_per_capita") != 0))
    )
    order = F.col("ratio") if rank_by == "ratio" else F.col("spend_per_capita")
    return base.orderBy(order.desc(), F.col("id_municipio").asc()).limit(k)


def chronic_admissions(wh: Warehouse, below: float = LOW_BELOW, above: float = SERVED_ABOVE) -> DataFrame:
    """Chronic admissions with known coverage and its `cohort`: 'low', 'mid' or 'served'."""
    adm = join_disease_hierarchy(
        wh.fato_internacoes.select("id_cid10_categoria", "id_municipio", "id_tempo_internacao", "fl_obito"),
        wh.dim_cid10_categoria, wh.dim_cid10_grupo,
    ).where(F.col("fl_doenca_cronica"))
    adm = _with_coverage(adm, wh, ("nu_perc_esgoto_tratado",)).where(F.col("nu_perc_esgoto_tratado").isNotNull())
    cov = F.col("nu_perc_esgoto_tratado")
    return adm.withColumn("cohort", F.when(cov < below, "low").when(cov > above, "served").otherwise("mid"))


def chronic_mortality_ratio_df(wh: Warehouse, below: float = LOW_BELOW, above: float = SERVED_ABOVE) -> DataFrame:
    """Death rate of chronic admissions by coverage cohort, and its ratio to the well-served rate.

    The three cohort rows are aggregated once; the well-served rate reaches the other rows through a
    window over those three rows, so the admissions are read once.
    """
    cohorts = (
        chronic_admissions(wh, below, above)
        .groupBy("cohort")
        .agg(F.count(F.lit(1)).alias("admissions"), F.count_if(F.col("fl_obito")).alias("deaths"))
        .withColumn("death_rate", F.col("deaths") / F.col("admissions"))
    )
    served_rate = F.max(F.when(F.col("cohort") == "served", F.col("death_rate"))).over(Window.partitionBy())
    return cohorts.withColumn("_served_rate", served_rate).select(
        "cohort", "admissions", "deaths", "death_rate",
        F.when(F.col("_served_rate") != 0, F.col("death_rate") / F.col("_served_rate")).alias("ratio_to_served"),
    )


def coverage_cells(wh: Warehouse) -> DataFrame:
    """Merged snapshots with known coverage and population over 0, with the spend of the admissions
    whose snapshot in force they are (0 when none)."""
    cells = merge_snapshots(wh.fato_indicadores_sociais).where(
        F.col("nu_perc_esgoto_tratado").isNotNull() & (F.col("nu_populacao") > 0)
    )
    adm = _with_coverage(
        wh.fato_internacoes.select("id_municipio", "id_tempo_internacao", "vl_total_internacao"), wh, ("id_indicador",)
    ).where(F.col("id_indicador").isNotNull())
    spend = adm.groupBy("id_indicador").agg(F.sum("vl_total_internacao").alias("spend"))
    return cells.join(spend, "id_indicador", "left").withColumn(
        "spend", F.coalesce(F.col("spend"), F.lit(0).cast("decimal(22,2)"))
    )


def stored_cells(wh: Warehouse) -> DataFrame:
    """`coverage_cells` written to the shared checkpoint folder: the cells (one row per snapshot) feed
    both a global fit and per-state statistics, and materialising them once keeps the admissions from
    being read and joined twice."""
    return coverage_cells(wh).checkpoint(eager=True)


def savings_at_state_average_df(wh: Warehouse, below: float = LOW_BELOW) -> DataFrame:
    """Estimated saving per state if low-coverage places reached their state's mean coverage.

    The slope of spend per inhabitant on coverage is fitted over all cells with `regr_slope`; state
    means are grouped aggregates joined back, not windows, so a large state does not gather its cells
    in one task. This is an association, not a causal estimate.
    """
    cells = stored_cells(wh).withColumn(
        "y", F.col("spend").cast("double") / F.col("nu_populacao").cast("double")
    ).withColumn("x", F.col("nu_perc_esgoto_tratado").cast("double"))
    slope = cells.agg(F.regr_slope("y", "x").alias("b"))
    states = wh.dim_municipio.select("id_municipio", "id_estado").join(
        wh.dim_estado.select("id_estado", "sg_uf"), "id_estado", "inner"
    )
    located = cells.join(states, "id_municipio", "inner")
    means = located.groupBy("sg_uf", "id_tempo").agg(F.avg("x").alias("state_mean"))
    low = located.where(F.col("nu_perc_esgoto_tratado") < below).join(means, ["sg_uf", "id_tempo"], "inner")
    low = low.crossJoin(F.broadcast(slope))
    gap = F.greatest(F.lit(0.0), F.col("state_mean") - F.col("x"))
    potential = F.greatest(F.lit(0.0), -F.col("b")) * gap * F.col("nu_populacao").cast("double")
    saving = F.least(F.col("spend").cast("double"), potential)
    return low.groupBy("sg_uf").agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum("spend").cast("decimal(22,2)").alias("current_cost"),
        F.sum(saving).alias("estimated_saving"),
    )


def savings_at_benchmark_cost_df(wh: Warehouse, below: float = LOW_BELOW, above: float = SERVED_ABOVE) -> DataFrame:
    """Spend of low-coverage admissions above what they would cost at the well-served mean.

    One pass over the admissions with their coverage at admission collects both the low-coverage
    totals and the well-served benchmark (exact mean, rounded half up).
    """
    adm = _with_coverage(
        wh.fato_internacoes.select("id_municipio", "id_tempo_internacao", "vl_total_internacao"), wh,
        ("nu_perc_esgoto_tratado",),
    )
    cov, cost = F.col("nu_perc_esgoto_tratado"), F.col("vl_total_internacao")
    totals = adm.agg(
        F.count_if(cov < below).alias("admissions"),
        F.sum(F.when(cov < below, cost)).cast("decimal(22,2)").alias("current_cost"),
        F.sum(F.when(cov > above, cost)).alias("_served_cost"),
        F.count_if(cov > above).alias("_served_n"),
    ).withColumn("benchmark_cost", mean_half_up(F.col("_served_cost"), F.col("_served_n")))
    return totals.select(
        "admissions", "current_cost", "benchmark_cost",
        (F.col("current_cost") - F.col("admissions").cast("decimal(20,0)") * F.col("benchmark_cost"))
        .cast("decimal(38,2)").alias("projected_saving"),
    )


def volume_and_coverage_df(wh: Warehouse) -> DataFrame:
    """Admission rows, municipalities with an admission, all municipalities and the covered share.

    Admissions are counted per municipality in one pass; a full outer join with the municipality ids
    then gives every figure from one aggregate.
    """
    per_mun = wh.fato_internacoes.groupBy("id_municipio").agg(F.count(F.lit(1)).alias("n"))
    mun_ids = wh.dim_municipio.where(F.col("id_municipio").isNotNull()).select("id_municipio").distinct().withColumn("_known", F.lit(True))
    joined = per_mun.join(mun_ids, "id_municipio", "full")
    return joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("admissions"),
        F.count_if(F.col("_known") & F.col("n").isNotNull()).alias("municipalities_covered"),
        F.count_if(F.col("_known")).alias("municipalities_total"),
    ).select(
        "admissions", "municipalities_covered", "municipalities_total",
        safe_ratio(F.col("municipalities_covered"), F.col("municipalities_total")).alias("coverage_share"),
    )


def spend_and_death_trend_df(adm: DataFrame, grain: str = "month") -> DataFrame:
    """Admissions, spend and deaths per admission year and month (or quarter, semester, year)."""
    from sanitas.functions.calendar import day_to_date

    d = day_to_date("id_tempo_internacao")
    period = {
        "month": F.month(d),
        "quarter": F.quarter(d),
        "semester": F.when(F.month(d) <= 6, 1).otherwise(2),
        "year": F.lit(0),
    }[grain]
    return adm.groupBy(F.year(d).alias("year"), period.cast("int").alias("period")).agg(
        F.count(F.lit(1)).alias("admissions"),
        F.sum("vl_total_internacao").cast("decimal(22,2)").alias("total_cost"),
        F.count_if(F.col("fl_obito")).alias("deaths"),
    )


def waterborne_cost_low_sanitation(spark: SparkSession, root: str) -> DataFrame:
    return waterborne_cost_low_sanitation_df(Warehouse(spark, root))


def pediatric_stay_correlation(spark: SparkSession, root: str) -> DataFrame:
    return pediatric_stay_correlation_df(Warehouse(spark, root))


def top_infectious_spend(spark: SparkSession, root: str) -> DataFrame:
    return top_infectious_spend_df(Warehouse(spark, root))


def chronic_mortality_ratio(spark: SparkSession, root: str) -> DataFrame:
    return chronic_mortality_ratio_df(Warehouse(spark, root))


def savings_at_state_average(spark: SparkSession, root: str) -> DataFrame:
    return savings_at_state_average_df(Warehouse(spark, root))


def savings_at_benchmark_cost(spark: SparkSession, root: str) -> DataFrame:
    return savings_at_benchmark_cost_df(Warehouse(spark, root))


def volume_and_coverage(spark: SparkSession, root: str) -> DataFrame:
    return volume_and_coverage_df(Warehouse(spark, root))


def spend_and_death_trend(spark: SparkSession, root: str) -> DataFrame:
    return spend_and_death_trend_df(Warehouse(spark, root).fato_internacoes)

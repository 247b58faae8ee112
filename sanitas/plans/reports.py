"""Dashboards and monitoring reports over the warehouse.

Every report aggregates the admission fact with partial (map-side) aggregation before any join with
municipality-level tables, so the shuffle carries one row per group rather than one per admission, and
a municipality holding a large share of admissions costs no more than any other group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sanitas.functions.calendar import day_month, day_to_date, jan_first_day
from sanitas.functions.text import valid_competence
from sanitas.operators.bands import age_band_id, assign_sanitation_band
from sanitas.operators.joins import join_disease_hierarchy, join_geography
from sanitas.operators.snapshots import join_asof, merge_snapshots
from sanitas.sources.warehouse import Warehouse

# A load more than this many days after the end of its billing month is late.
LATE_LOAD_DAYS = 60
REPORT_YEARS = (2015, 2024)


def _waterborne(wh: Warehouse, adm: DataFrame) -> DataFrame:
    return join_disease_hierarchy(adm, wh.dim_cid10_categoria, wh.dim_cid10_grupo).where(F.col("fl_veiculacao_hidrica"))


def state_spend_ranking_df(wh: Warehouse) -> DataFrame:
    """Rank of each municipality within its state and year by waterborne spend per inhabitant.

    Spend is summed per (municipality, year) first; the rank window then runs over one row per place
    and year of a state.
    """
    adm = wh.fato_internacoes.select("id_cid10_categoria", "id_municipio", "id_tempo_internacao", "vl_total_internacao")
    spend = (
        _waterborne(wh, adm)
        .groupBy("id_municipio", F.year(day_to_date("id_tempo_internacao")).alias("nu_ano"))
        .agg(F.sum("vl_total_internacao").alias("spend"))
        .where(F.col("spend") > 0)
    )
    places = join_geography(wh.dim_municipio.select("id_municipio", "id_estado", "nu_populacao"), wh.dim_estado).where(
        F.col("nu_populacao") > 0
    )
    ranked = spend.join(places, "id_municipio", "inner").withColumn(
        "spend_per_capita", F.col("spend").cast("double") / F.col("nu_populacao").cast("double")
    )
    w = Window.partitionBy("sg_uf", "nu_ano").orderBy(F.col("spend_per_capita").desc())
    return ranked.select(
        "sg_uf", F.col("nu_ano").cast("int").alias("nu_ano"), "id_municipio", "spend_per_capita",
        F.rank().over(w).cast("int").alias("rank_in_state"),
    )


def rolling_municipal_spend_df(adm: DataFrame) -> DataFrame:
    """Monthly spend per municipality with the trailing twelve-month total (missing months count 0).

    Months are summed first; the range window then spans at most twelve monthly rows per place.
    """
    d = day_to_date("id_tempo_internacao")
    monthly = adm.groupBy(
        "id_municipio", (F.year(d) * 12 + F.month(d) - 1).alias("_month_index")
    ).agg(F.sum("vl_total_internacao").alias("month_cost"))
    w = Window.partitionBy("id_municipio").orderBy("_month_index").rangeBetween(-11, 0)
    return monthly.select(
        "id_municipio",
        F.format_string("%04d-%02d", F.floor(F.col("_month_index") / 12), F.col("_month_index") % 12 + 1).alias("month"),
        F.col("month_cost").cast("decimal(22,2)").alias("month_cost"),
        F.sum("month_cost").over(w).cast("decimal(22,2)").alias("rolling_12m_cost"),
    )


def join_band_at_admission(adm: DataFrame, wh: Warehouse) -> DataFrame:
    """Attach the coverage in force at admission and its computed band (the stored band is not trusted).

    The plain snapshots are joined first: their size is known, so Spark can broadcast them.
    """
    adm = join_asof(adm, wh.fato_indicadores_sociais, "id_tempo_internacao", ("nu_perc_esgoto_tratado",))
    return assign_sanitation_band(adm, "nu_perc_esgoto_tratado", wh.dim_nivel_saneamento)


def banded_snapshots(wh: Warehouse) -> DataFrame:
    """Merged snapshots with the band their coverage falls in (the stored band is not trusted)."""
    return assign_sanitation_band(merge_snapshots(wh.fato_indicadores_sociais), "nu_perc_esgoto_tratado", wh.dim_nivel_saneamento, prefix="band_")


def sanitation_band_transitions_df(wh: Warehouse) -> DataFrame:
    """How often a municipality's band changes from one snapshot to the next, per (from, to) pair."""
    s = banded_snapshots(wh)
    nxt = Window.partitionBy("id_municipio").orderBy("id_tempo")
    pairs = s.select(
        F.col("band_ds_nivel").alias("from_band"), F.lead("band_ds_nivel").over(nxt).alias("to_band"),
        F.lead("id_tempo").over(nxt).alias("_next_day"),
    )
    return (
        pairs.where(F.col("_next_day").isNotNull() & F.col("from_band").isNotNull() & F.col("to_band").isNotNull())
        .where(F.col("from_band") != F.col("to_band"))
        .groupBy("from_band", "to_band")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def snapshot_gaps_df(wh: Warehouse, years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """(municipality, year) pairs with no snapshot dated 1 January of that year."""
    grid = wh.dim_municipio.select("id_municipio").where(F.col("id_municipio").isNotNull()).distinct().select(
        "id_municipio", F.explode(F.sequence(F.lit(years[0]), F.lit(years[1]))).alias("nu_ano")
    ).withColumn("_day", jan_first_day("nu_ano"))
    present = wh.fato_indicadores_sociais.select(F.col("id_municipio").alias("_m"), F.col("id_tempo").alias("_t"))
    cond = (F.col("id_municipio") == F.col("_m")) & (F.col("_day") == F.col("_t"))
    return grid.join(present, cond, "left_anti").select("id_municipio", F.col("nu_ano").cast("int"))


def duplicate_admission_replays_df(adm: DataFrame) -> DataFrame:
    """Groups of admissions equal in every column but id and load time (NULL equal to NULL).

    Few admissions are replays, so rows whose hash occurs once are left out before rows are compared.
    """
    content = [c for c in adm.columns if c not in ("id_internacao", "dt_carga_etl")]
    row_hash = F.xxhash64(*content).alias("_hash")
    repeated = adm.select(row_hash).groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash")
    return (
        adm.select("*", row_hash).join(repeated, "_hash", "left_semi").groupBy(*content)
        .agg(
            F.min("id_internacao").alias("first_id"),
            F.count(F.lit(1)).alias("copies"),
            F.sort_array(F.collect_list("id_internacao")).alias("ids"),
        )
        .where(F.col("copies") >= 2)
        .select("first_id", "copies", "ids")
    )


def load_lag_by_competence_df(adm: DataFrame, late_days: int = LATE_LOAD_DAYS) -> DataFrame:
    """Per valid billing month: admissions, loads later than `late_days` after month end, largest lag."""
    valid = adm.where(valid_competence("ds_competencia"))
    month_end = F.last_day(F.to_date(F.concat(F.col("ds_competencia"), F.lit("01")), "yyyyMMdd"))
    lag = F.datediff(F.to_date("dt_carga_etl"), month_end)
    return valid.groupBy("ds_competencia").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_if(lag > late_days).alias("late_loads"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def mortality_by_age_and_sanitation_df(wh: Warehouse) -> DataFrame:
    """Death rate by patient age band and the computed band of the coverage in force at admission."""
    adm = wh.fato_internacoes.select("id_paciente", "id_municipio", "id_tempo_internacao", "fl_obito")
    ages = wh.dim_paciente.select("id_paciente", age_band_id("nu_idade_anos").alias("band_id")).where(F.col("band_id").isNotNull())
    adm = adm.join(ages, "id_paciente", "inner")
    adm = join_band_at_admission(adm, wh).where(F.col("ds_nivel").isNotNull())
    return adm.groupBy("band_id", "ds_nivel").agg(
        F.count(F.lit(1)).alias("admissions"), F.count_if(F.col("fl_obito")).alias("deaths")
    ).withColumn("death_rate", F.col("deaths") / F.col("admissions"))


def icu_use_by_sanitation_df(wh: Warehouse) -> DataFrame:
    """Intensive-care use by the computed band of the coverage in force at admission (NULL band kept)."""
    adm = wh.fato_internacoes.select("id_municipio", "id_tempo_internacao", "nu_dias_uti")
    adm = join_band_at_admission(adm, wh)
    return adm.groupBy("ds_nivel").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_if(F.col("nu_dias_uti") > 0).alias("icu_admissions"),
        F.coalesce(F.sum(F.col("nu_dias_uti").cast("bigint")), F.lit(0).cast("bigint")).alias("icu_days"),
    ).withColumn("icu_share", F.col("icu_admissions") / F.col("admissions"))


def notifiable_disease_monthly_df(wh: Warehouse) -> DataFrame:
    """Monthly admissions and deaths per compulsorily notifiable disease category."""
    cats = wh.dim_cid10_categoria.where(F.col("fl_notificacao_compulsoria")).select(
        F.col("id_categoria").alias("id_cid10_categoria"), "co_categoria"
    )
    adm = wh.fato_internacoes.select("id_cid10_categoria", "id_tempo_internacao", "fl_obito").join(cats, "id_cid10_categoria", "inner")
    return adm.groupBy(day_month("id_tempo_internacao").alias("month"), "co_categoria").agg(
        F.count(F.lit(1)).alias("admissions"), F.count_if(F.col("fl_obito")).alias("deaths")
    )


def _waterborne_counts_by_year(wh: Warehouse) -> DataFrame:
    adm = wh.fato_internacoes.select("id_cid10_categoria", "id_municipio", "id_tempo_internacao")
    return _waterborne(wh, adm).groupBy(
        "id_municipio", F.year(day_to_date("id_tempo_internacao")).alias("nu_ano")
    ).agg(F.count(F.lit(1)).alias("cases"))


def investment_before_after_df(wh: Warehouse) -> DataFrame:
    """Waterborne admissions per 10,000 inhabitants in the year before and after each investment year.

    Each yearly count is offered to the investment year after it (as 'before') and the one before it
    (as 'after') in a single pass, then matched to investment years by equality.
    """
    mun = wh.dim_municipio.select("id_municipio", "nu_populacao")
    invest = (
        wh.dim_investimento_infraestrutura.groupBy(
            "id_municipio", F.year(day_to_date("id_tempo")).alias("nu_ano")
        )
        .agg(F.sum("vl_investimento").cast("decimal(25,2)").alias("investment_total"))
        .where(F.col("investment_total") > 0)
        .join(mun, "id_municipio", "inner")
    )
    around = _waterborne_counts_by_year(wh).selectExpr(
        "id_municipio",
        "inline(array(named_struct('nu_ano', nu_ano + 1, 'before', cases, 'after', 0L),"
        " named_struct('nu_ano', nu_ano - 1, 'before', 0L, 'after', cases)))",
    ).groupBy("id_municipio", "nu_ano").agg(F.sum("before").alias("_before"), F.sum("after").alias("_after"))
    pop = F.when(F.col("nu_populacao") > 0, F.col("nu_populacao").cast("double"))
    return invest.join(around, ["id_municipio", "nu_ano"], "left").select(
        "id_municipio", F.col("nu_ano").cast("int"), "investment_total",
        (F.coalesce(F.col("_before"), F.lit(0)) * 10000 / pop).alias("rate_before"),
        (F.coalesce(F.col("_after"), F.lit(0)) * 10000 / pop).alias("rate_after"),
    )


def waterborne_outlier_municipalities_df(wh: Warehouse, years: tuple[int, int] = REPORT_YEARS, z: float = 2.0) -> DataFrame:
    """Municipality-years whose waterborne rate exceeds the state mean by more than `z` sample SDs.

    Admissions are counted per (municipality, year) first; the state statistics are then windows over
    one row per municipality of a state and year, so the admissions are read once.
    """
    places = join_geography(
        wh.dim_municipio.select("id_municipio", "id_estado", "nu_populacao").where(F.col("nu_populacao") > 0), wh.dim_estado
    )
    grid = places.select("id_municipio", "sg_uf", "nu_populacao", F.explode(F.sequence(F.lit(years[0]), F.lit(years[1]))).alias("nu_ano"))
    rates = grid.join(_waterborne_counts_by_year(wh), ["id_municipio", "nu_ano"], "left").withColumn(
        "rate", F.coalesce(F.col("cases"), F.lit(0)) * 10000.0 / F.col("nu_populacao").cast("double")
    )
    state_year = Window.partitionBy("sg_uf", "nu_ano")
    stats = rates.withColumn("state_mean", F.avg("rate").over(state_year)).withColumn(
        "state_sd", F.stddev_samp("rate").over(state_year)
    )
    return (
        stats.where(F.col("rate") > F.col("state_mean") + z * F.col("state_sd"))
        .select("sg_uf", F.col("nu_ano").cast("int"), "id_municipio", "rate", "state_mean", "state_sd")
    )


def capital_vs_interior_cost_df(wh: Warehouse) -> DataFrame:
    """Admission cost and stay of capitals against other municipalities by admission year."""
    adm = wh.fato_internacoes.select("id_municipio", "id_tempo_internacao", "vl_total_internacao", "nu_dias_permanencia")
    per_mun = adm.groupBy("id_municipio", F.year(day_to_date("id_tempo_internacao")).alias("nu_ano")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("vl_total_internacao").alias("cost"),
        F.sum(F.col("nu_dias_permanencia").cast("bigint")).alias("stay"),
        F.count("nu_dias_permanencia").alias("stay_n"),
    )
    joined = per_mun.join(wh.dim_municipio.select("id_municipio", "fl_capital"), "id_municipio", "inner")
    return joined.groupBy("fl_capital", F.col("nu_ano").cast("int").alias("nu_ano")).agg(
        F.sum("n").alias("admissions"),
        F.sum("cost").cast("decimal(22,2)").alias("total_cost"),
        (F.sum("cost").cast("double") / F.sum("n")).alias("mean_cost"),
        F.try_divide(F.sum("stay").cast("double"), F.sum("stay_n").cast("double")).alias("mean_stay"),
    )


def disease_cost_rollup_df(wh: Warehouse) -> DataFrame:
    """Admissions and cost rolled up category -> group -> chapter -> total.

    Admissions are summed per category first: a rollup makes a copy of its input for each level.
    """
    per_category = wh.fato_internacoes.groupBy("id_cid10_categoria").agg(
        F.count(F.lit(1)).alias("n"), F.sum("vl_total_internacao").alias("cost")
    )
    adm = join_disease_hierarchy(per_category, wh.dim_cid10_categoria, wh.dim_cid10_grupo, wh.dim_cid10_capitulo)
    level = F.grouping_id("co_capitulo", "co_grupo", "co_categoria")
    return adm.rollup("co_capitulo", "co_grupo", "co_categoria").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("admissions"),
        F.sum("cost").cast("decimal(22,2)").alias("total_cost"),
        level.alias("_level"),
    ).select(
        F.when(F.col("_level") == 0, "category").when(F.col("_level") == 1, "group")
        .when(F.col("_level") == 3, "chapter").otherwise("total").alias("level"),
        "co_capitulo", "co_grupo", "co_categoria", "admissions", "total_cost",
    )


def geography_cost_rollup_df(wh: Warehouse) -> DataFrame:
    """Cost and deaths by region, state and admission year with subtotals at each level."""
    adm = wh.fato_internacoes.select("id_municipio", "id_tempo_internacao", "vl_total_internacao", "fl_obito")
    per_mun = adm.groupBy("id_municipio", F.year(day_to_date("id_tempo_internacao")).alias("nu_ano")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("vl_total_internacao").alias("cost"), F.count_if(F.col("fl_obito")).alias("d")
    )
    places = join_geography(wh.dim_municipio.select("id_municipio", "id_estado"), wh.dim_estado)
    joined = per_mun.join(places, "id_municipio", "inner")
    level = F.grouping_id("id_regiao", "sg_uf", "nu_ano")
    return joined.rollup("id_regiao", "sg_uf", "nu_ano").agg(
        F.sum("n").alias("admissions"), F.sum("cost").cast("decimal(22,2)").alias("total_cost"),
        F.sum("d").alias("deaths"), level.alias("_level"),
    ).select(
        F.when(F.col("_level") == 0, "region_state_year").when(F.col("_level") == 1, "region_state")
        .when(F.col("_level") == 3, "region").otherwise("total").alias("level"),
        "id_regiao", "sg_uf", F.col("nu_ano").cast("int").alias("nu_ano"), "admissions", "total_cost", "deaths",
    )


def coverage_trend_per_municipality_df(ind: DataFrame) -> DataFrame:
    """Coverage change between each municipality's first and last merged snapshot with coverage."""
    s = merge_snapshots(ind).where(F.col("nu_perc_esgoto_tratado").isNotNull())
    agg = s.groupBy("id_municipio").agg(
        F.min("id_tempo").alias("first_day"), F.max("id_tempo").alias("last_day"),
        F.min_by("nu_perc_esgoto_tratado", "id_tempo").alias("first_coverage"),
        F.max_by("nu_perc_esgoto_tratado", "id_tempo").alias("last_coverage"),
    )
    change = (F.col("last_coverage") - F.col("first_coverage")).cast("decimal(6,2)")
    days = (F.col("last_day") - F.col("first_day")).cast("double")
    return agg.select(
        "id_municipio", "first_day", "last_day", "first_coverage", "last_coverage", change.alias("change"),
        F.when(days != 0, change.cast("double") / (days / 365.25)).alias("per_year"),
    )


def waterborne_seasonality_df(wh: Warehouse) -> DataFrame:
    """Share of waterborne admissions by calendar month over all years."""
    categories = wh.dim_cid10_categoria.select(F.col("id_categoria").alias("id_cid10_categoria"), "id_grupo")
    groups = wh.dim_cid10_grupo.select("id_grupo", "fl_veiculacao_hidrica")
    adm = wh.fato_internacoes.select("id_cid10_categoria", "id_tempo_internacao").join(categories, "id_cid10_categoria", "left")
    adm = adm.join(groups, "id_grupo", "left")
    return adm.groupBy(F.month(day_to_date("id_tempo_internacao")).cast("int").alias("nu_mes")).agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_if(F.coalesce(F.col("fl_veiculacao_hidrica"), F.lit(False))).alias("waterborne"),
    ).withColumn("share", F.col("waterborne") / F.col("admissions"))


def state_indicator_summary_df(wh: Warehouse) -> DataFrame:
    """Population-weighted sewage and water coverage per state and year from 1 January snapshots."""
    s = merge_snapshots(wh.fato_indicadores_sociais)
    d = day_to_date("id_tempo")
    s = s.where((F.month(d) == 1) & (F.dayofmonth(d) == 1)).withColumn("nu_ano", F.year(d))
    places = join_geography(wh.dim_municipio.select("id_municipio", "id_estado"), wh.dim_estado)
    s = s.join(places, "id_municipio", "inner")
    pop = F.col("nu_populacao").cast("double")

    def weighted(col: str):
        ok = F.col(col).isNotNull() & (F.col("nu_populacao") > 0)
        return F.try_divide(
            F.sum(F.when(ok, F.col(col).cast("double") * pop)), F.sum(F.when(ok, pop))
        )

    return s.groupBy("sg_uf", F.col("nu_ano").cast("int").alias("nu_ano")).agg(
        F.count(F.lit(1)).alias("municipalities"),
        F.sum(F.col("nu_populacao").cast("bigint")).alias("population"),
        weighted("nu_perc_esgoto_tratado").alias("sewage_pct"),
        weighted("nu_perc_agua_tratada").alias("water_pct"),
    )


def approx_municipalities_per_month_df(adm: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact admissions and HyperLogLog++ distinct municipalities per admission month."""
    return adm.groupBy(day_month("id_tempo_internacao").alias("month")).agg(
        F.count(F.lit(1)).alias("admissions"),
        F.approx_count_distinct("id_municipio", rsd).cast("double").alias("municipalities_approx"),
    )


def approx_cost_quantiles_by_chapter_df(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Approximate cost quantiles per disease chapter; rank error at most 1/accuracy of the group."""
    adm = join_disease_hierarchy(
        wh.fato_internacoes.select("id_cid10_categoria", "vl_total_internacao"),
        wh.dim_cid10_categoria, wh.dim_cid10_grupo, wh.dim_cid10_capitulo,
    )
    q = F.percentile_approx(F.col("vl_total_internacao").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return adm.groupBy("co_capitulo").agg(F.count(F.lit(1)).alias("admissions"), q.alias("_q")).select(
        "co_capitulo", "admissions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def stay_by_disease_group_and_band_df(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Length of stay per disease group and the sanitation band in force at admission.

    Admissions with a known group and a non-negative stay; the band is computed from the coverage of
    the snapshot in force (NULL band kept as its own row). Mean stay is exact; the median and 90th
    percentile come from Spark's quantile sketch (rank error at most 1/accuracy of the group).
    """
    adm = join_disease_hierarchy(
        wh.fato_internacoes.select("id_cid10_categoria", "id_municipio", "id_tempo_internacao", "nu_dias_permanencia")
        .where(F.col("nu_dias_permanencia") >= 0),
        wh.dim_cid10_categoria, wh.dim_cid10_grupo,
    )
    adm = join_band_at_admission(adm, wh)
    q = F.percentile_approx(F.col("nu_dias_permanencia").cast("double"), [0.5, 0.9], accuracy)
    return adm.groupBy("co_grupo", "ds_nivel").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.avg(F.col("nu_dias_permanencia").cast("double")).alias("mean_stay"),
        q.alias("_q"),
    ).select("co_grupo", "ds_nivel", "admissions", "mean_stay", F.col("_q")[0].alias("median_stay"), F.col("_q")[1].alias("p90_stay"))


def stay_by_disease_group_and_band(spark: SparkSession, root: str) -> DataFrame:
    return stay_by_disease_group_and_band_df(Warehouse(spark, root))


def state_spend_ranking(spark: SparkSession, root: str) -> DataFrame:
    return state_spend_ranking_df(Warehouse(spark, root))


def rolling_municipal_spend(spark: SparkSession, root: str) -> DataFrame:
    return rolling_municipal_spend_df(Warehouse(spark, root).fato_internacoes)


def sanitation_band_transitions(spark: SparkSession, root: str) -> DataFrame:
    return sanitation_band_transitions_df(Warehouse(spark, root))


def snapshot_gaps(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_gaps_df(Warehouse(spark, root))


def duplicate_admission_replays(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_admission_replays_df(Warehouse(spark, root).fato_internacoes)


def load_lag_by_competence(spark: SparkSession, root: str) -> DataFrame:
    return load_lag_by_competence_df(Warehouse(spark, root).fato_internacoes)


def mortality_by_age_and_sanitation(spark: SparkSession, root: str) -> DataFrame:
    return mortality_by_age_and_sanitation_df(Warehouse(spark, root))


def icu_use_by_sanitation(spark: SparkSession, root: str) -> DataFrame:
    return icu_use_by_sanitation_df(Warehouse(spark, root))


def notifiable_disease_monthly(spark: SparkSession, root: str) -> DataFrame:
    return notifiable_disease_monthly_df(Warehouse(spark, root))


def investment_before_after(spark: SparkSession, root: str) -> DataFrame:
    return investment_before_after_df(Warehouse(spark, root))


def waterborne_outlier_municipalities(spark: SparkSession, root: str) -> DataFrame:
    return waterborne_outlier_municipalities_df(Warehouse(spark, root))


def capital_vs_interior_cost(spark: SparkSession, root: str) -> DataFrame:
    return capital_vs_interior_cost_df(Warehouse(spark, root))


def disease_cost_rollup(spark: SparkSession, root: str) -> DataFrame:
    return disease_cost_rollup_df(Warehouse(spark, root))


def geography_cost_rollup(spark: SparkSession, root: str) -> DataFrame:
    return geography_cost_rollup_df(Warehouse(spark, root))


def coverage_trend_per_municipality(spark: SparkSession, root: str) -> DataFrame:
    return coverage_trend_per_municipality_df(Warehouse(spark, root).fato_indicadores_sociais)


def waterborne_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return waterborne_seasonality_df(Warehouse(spark, root))


def state_indicator_summary(spark: SparkSession, root: str) -> DataFrame:
    return state_indicator_summary_df(Warehouse(spark, root))


def approx_municipalities_per_month(spark: SparkSession, root: str) -> DataFrame:
    return approx_municipalities_per_month_df(Warehouse(spark, root).fato_internacoes)


def approx_cost_quantiles_by_chapter(spark: SparkSession, root: str) -> DataFrame:
    return approx_cost_quantiles_by_chapter_df(Warehouse(spark, root))

"""Where patients are treated, how full hospitals are, who comes back and what intensive care costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sanitas.functions.calendar import day_to_date
from sanitas.operators.components import connected_components
from sanitas.session import settle
from sanitas.sources.warehouse import Warehouse

READMISSION_DAYS = 30
#: Stays of one patient profile are looked at in spans of so many days, so that a common profile is no single group.
SPAN_DAYS = 64


def hospital_catchment_areas_df(adm: DataFrame, facilities: DataFrame) -> DataFrame:
    """Each municipality's main place of treatment, and the area that such links connect.

    Admissions are counted per pair of home and place first; the rest works on those counts.
    """
    places = facilities.where("id_municipio IS NOT NULL").select("id_estabelecimento", F.col("id_municipio").alias("place"))
    pairs = settle(
        adm.where("id_municipio IS NOT NULL").select("id_municipio", "id_estabelecimento").join(places, "id_estabelecimento")
        .groupBy("id_municipio", "place").agg(F.count("*").alias("n"))
    )
    homes = pairs.groupBy("id_municipio").agg(
        F.sum("n").alias("admissions"), F.max(F.struct("n", (-F.col("place")).alias("lowest"))).alias("most")
    ).select("id_municipio", "admissions", (-F.col("most.lowest")).alias("id_municipio_destino"), (F.col("most.n") / F.col("admissions")).alias("destination_share"))
    areas = connected_components(homes.selectExpr("id_municipio AS a", "id_municipio_destino AS b"))
    everyone = homes.select("id_municipio").union(homes.select("id_municipio_destino")).distinct()
    return everyone.join(homes, "id_municipio", "left").join(areas.withColumnRenamed("node", "id_municipio"), "id_municipio", "left").select(
        "id_municipio", F.coalesce("admissions", F.lit(0)).alias("admissions"), "id_municipio_destino", "destination_share",
        F.coalesce("component", "id_municipio").alias("id_area"),
    )


def facility_bed_occupancy_df(adm: DataFrame, facilities: DataFrame) -> DataFrame:
    """Beds in use per facility and month, from arrivals and departures.

    Stays are never spread out into days: between two days on which patients come or go, the number of
    beds in use stays the same, and a facility has at most one such stretch for each day.
    """
    stays = adm.where("id_estabelecimento IS NOT NULL AND id_tempo_alta > id_tempo_internacao")
    changes = stays.selectExpr(
        "id_estabelecimento", "inline(array(struct(id_tempo_internacao AS day, 1L AS n), struct(id_tempo_alta AS day, -1L AS n)))"
    ).groupBy("id_estabelecimento", "day").agg(F.sum("n").alias("n"))
    days = Window.partitionBy("id_estabelecimento").orderBy("day")
    stretches = changes.select(
        "id_estabelecimento", day_to_date("day").alias("start"), day_to_date(F.lead("day").over(days)).alias("end"), F.sum("n").over(days).alias("beds")
    ).where("beds > 0")
    monthly = stretches.withColumn("month", F.expr("explode(sequence(trunc(start, 'month'), trunc(date_sub(end, 1), 'month'), INTERVAL 1 MONTH))"))
    within = monthly.withColumn("days", F.expr("datediff(least(end, add_months(month, 1)), greatest(start, month))").cast("bigint"))
    capacity = facilities.select("id_estabelecimento", "nu_leitos_sus")
    over = F.when(F.col("beds") > F.col("nu_leitos_sus"), F.col("days")).otherwise(0)
    rated = F.col("nu_leitos_sus") > 0
    return within.join(capacity, "id_estabelecimento", "left").groupBy("id_estabelecimento", "month", "nu_leitos_sus").agg(
        F.sum(F.col("beds") * F.col("days")).alias("bed_days"), F.max("beds").alias("peak_patients"), F.sum(over).alias("over")
    ).select(
        "id_estabelecimento", F.date_format("month", "yyyy-MM").alias("mes"), "bed_days", "peak_patients", "nu_leitos_sus",
        F.when(rated, F.col("over")).alias("days_over_capacity"),
        F.when(rated, F.col("bed_days") / (F.col("nu_leitos_sus").cast("double") * F.dayofmonth(F.last_day("month")))).alias("occupancy"),
    )


def readmissions_df(adm: DataFrame, within_days: int = READMISSION_DAYS) -> DataFrame:
    """Admissions 1 to `within_days` days after a discharge of the same profile and municipality.

    Discharges are reduced to one for each day first, and each is copied to the spans of days where it can
    matter, so a window only ever holds one span of one profile and place.
    """
    known = adm.where("id_paciente IS NOT NULL AND id_municipio IS NOT NULL")
    alive = known.where("id_tempo_alta >= id_tempo_internacao AND NOT coalesce(fl_obito, false)")
    left = alive.groupBy("id_paciente", "id_municipio", F.col("id_tempo_alta").alias("day")).agg(F.min("id_internacao").alias("before")).selectExpr(
        "id_paciente", "id_municipio", "day", "before", "CAST(NULL AS bigint) AS id_internacao",
        f"explode(sequence((day + 1) div {SPAN_DAYS}, (day + {within_days}) div {SPAN_DAYS})) AS span",
    )
    came = known.selectExpr(
        "id_paciente", "id_municipio", "id_tempo_internacao AS day", "CAST(NULL AS bigint) AS before", "id_internacao",
        f"id_tempo_internacao div {SPAN_DAYS} AS span",
    )
    recent = Window.partitionBy("id_paciente", "id_municipio", "span").orderBy("day").rangeBetween(-within_days, -1)
    last = F.max(F.when(F.col("before").isNotNull(), F.struct("day", "before"))).over(recent)
    return left.union(came).withColumn("last", last).where("id_internacao IS NOT NULL AND last IS NOT NULL").select(
        "id_internacao", F.col("last.before").alias("id_internacao_anterior"), (F.col("day") - F.col("last.day")).cast("int").alias("dias_desde_alta"),
        "id_paciente", "id_municipio",
    )


def icu_cost_share_df(wh: Warehouse) -> DataFrame:
    """Cost of stays with intensive care in all admission cost, per state and year."""
    costs = wh.fato_internacoes.groupBy("id_municipio", F.year(day_to_date("id_tempo_internacao")).alias("nu_ano")).agg(
        F.sum("vl_total_internacao").alias("total"), F.sum(F.when(F.col("nu_dias_uti") > 0, F.col("vl_total_internacao"))).alias("icu")
    )
    states = wh.dim_municipio.select("id_municipio", "id_estado").join(wh.dim_estado.select("id_estado", "sg_uf"), "id_estado")
    return costs.join(states, "id_municipio", "left").groupBy("id_estado", "sg_uf", "nu_ano").agg(
        F.sum("total").cast("decimal(22,2)").alias("total_cost"), F.coalesce(F.sum("icu"), F.lit(0)).cast("decimal(22,2)").alias("icu_cost")
    ).withColumn("icu_share", F.try_divide(F.col("icu_cost").cast("double"), F.col("total_cost").cast("double")))


def municipality_year_panel_df(wh: Warehouse) -> DataFrame:
    """Admissions, indicators and investment side by side, one row per municipality and year.

    Each fact is brought to that grain on its own, so none multiplies another.
    """
    from sanitas.operators.snapshots import merge_snapshots

    year = lambda day: F.year(day_to_date(day)).alias("nu_ano")
    categories = wh.dim_cid10_categoria.select(F.col("id_categoria").alias("id_cid10_categoria"), "id_grupo")
    groups = wh.dim_cid10_grupo.select("id_grupo", "fl_veiculacao_hidrica", "fl_doenca_cronica")
    adm = wh.fato_internacoes.join(categories, "id_cid10_categoria", "left").join(groups, "id_grupo", "left")
    cost, water = F.col("vl_total_internacao"), F.col("fl_veiculacao_hidrica")
    care = adm.groupBy("id_municipio", year("id_tempo_internacao")).agg(
        F.count("*").alias("admissions"), F.sum(cost).alias("total_cost"), F.count_if("fl_obito").alias("deaths"),
        F.count_if(water).alias("waterborne_admissions"), F.sum(F.when(water, cost)).alias("waterborne_cost"),
        F.count_if(F.col("fl_obito") & F.col("fl_doenca_cronica")).alias("chronic_deaths"),
    )
    indicators = ("nu_perc_esgoto_tratado", "nu_perc_agua_tratada", "vl_renda_media_per_capita", "nu_idhm", "nu_populacao")
    latest = merge_snapshots(wh.fato_indicadores_sociais).groupBy("id_municipio", year("id_tempo")).agg(
        F.max_by(F.struct(*indicators), "id_tempo").alias("snapshot")
    )
    spent = wh.dim_investimento_infraestrutura.groupBy("id_municipio", year("id_tempo")).agg(F.sum("vl_investimento").alias("investment"))
    keys = ["id_municipio", "nu_ano"]
    panel = care.join(latest, keys, "full").join(spent, keys, "full")
    places = wh.dim_municipio.select("id_municipio", "ds_municipio", "id_estado").join(wh.dim_estado.select("id_estado", "sg_uf"), "id_estado", "left")
    none = lambda c, kind: F.coalesce(c, F.lit(0)).cast(kind).alias(c)
    return panel.join(places, "id_municipio", "left").select(
        *keys, "ds_municipio", "sg_uf", none("admissions", "bigint"), none("total_cost", "decimal(22,2)"), none("deaths", "bigint"),
        none("waterborne_admissions", "bigint"), none("waterborne_cost", "decimal(22,2)"), none("chronic_deaths", "bigint"),
        *[F.col(f"snapshot.{c}").alias(c) for c in indicators], none("investment", "decimal(25,2)"),
    )


def hospital_catchment_areas(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return hospital_catchment_areas_df(wh.fato_internacoes, wh.dim_estabelecimento_saude)


def facility_bed_occupancy(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return facility_bed_occupancy_df(wh.fato_internacoes, wh.dim_estabelecimento_saude)


def readmissions_within_30_days(spark: SparkSession, root: str) -> DataFrame:
    return readmissions_df(Warehouse(spark, root).fato_internacoes)


def icu_cost_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    return icu_cost_share_df(Warehouse(spark, root))


def municipality_year_panel(spark: SparkSession, root: str) -> DataFrame:
    return municipality_year_panel_df(Warehouse(spark, root))

"""Monthly admissions per state for the coming year, to plan hospital capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sanitas.functions.calendar import day_to_date
from sanitas.session import settle
from sanitas.sources.warehouse import Warehouse

SEASON_YEARS = 3


def monthly_admissions(admissions: DataFrame, municipalities: DataFrame, states: DataFrame) -> DataFrame:
    """`id_estado, month, n`, months counted from year 0; admissions without a listed place or a day are left out."""
    day = day_to_date("id_tempo_internacao")
    by_place = admissions.where("id_tempo_internacao IS NOT NULL").groupBy(
        "id_municipio", (F.year(day) * 12 + F.month(day) - 1).alias("month")
    ).agg(F.count("*").alias("n"))
    places = municipalities.select("id_municipio", "id_estado").join(states.select("id_estado"), "id_estado", "left_semi")
    return by_place.join(places, "id_municipio", "left").groupBy("id_estado", "month").agg(F.sum("n").alias("n"))


def forecast_admissions(monthly: DataFrame, states: DataFrame) -> DataFrame:
    """`id_estado, mes, admissions, forecast` for the last known year and the year after it.

    A state's forecast is its monthly mean of the twelve months before the forecast year, times the season: the
    share that all states together had in that calendar month over the years before. Single months of
    small states vary by chance, which this evens out. Nothing of a forecast year is used for it.
    """
    monthly = settle(monthly)
    last = monthly.agg(F.max("month").alias("last"))
    years = last.selectExpr("last", "explode(array(last - 12, last)) AS known")  # the last month known before each forecast year
    past = monthly.where("id_estado IS NOT NULL").join(
        F.broadcast(years), F.expr(f"month > known - {12 * SEASON_YEARS} AND month <= known")
    )
    level = past.where("month > known - 12").groupBy("id_estado", "known").agg((F.sum("n") / 12).alias("level"))
    season = past.groupBy("known", "month").agg(F.sum("n").alias("total")).groupBy(
        "known", F.expr("month % 12").alias("of_year")
    ).agg(F.avg("total").alias("usual")).withColumn("season", F.col("usual") / F.avg("usual").over(Window.partitionBy("known")))
    months = years.selectExpr("last", "known", "explode(sequence(known + 1, known + 12)) AS month").withColumn("of_year", F.expr("month % 12"))
    wanted = states.select("id_estado").distinct().crossJoin(F.broadcast(months))  # 24 months
    return (
        wanted.join(level, ["id_estado", "known"], "left").join(season, ["known", "of_year"], "left")
        .join(monthly, ["id_estado", "month"], "left").selectExpr(
            "id_estado", "format_string('%04d-%02d', month div 12, of_year + 1) AS mes",
            "if(month <= last, coalesce(n, 0L), NULL) AS admissions", "coalesce(level, 0D) * coalesce(season, 1D) AS forecast",
        )
    )


def admission_forecast_by_state(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return forecast_admissions(monthly_admissions(wh.fato_internacoes, wh.dim_municipio, wh.dim_estado), wh.dim_estado)

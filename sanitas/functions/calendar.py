"""Day keys and calendar expressions.

Day key k is the date 2014-12-31 plus k days, so key 1 is 2015-01-01 and key 4018 is 2025-12-31.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from sanitas.schema import CALENDAR_EPOCH, CALENDAR_FIRST_KEY, CALENDAR_LAST_KEY



def epoch() -> Column:
    """The date before day key 1."""
    return F.lit(CALENDAR_EPOCH).cast("date")

# Portuguese month names, January to December, as the calendar dimension stores them.
MONTH_NAMES_PT = ("Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho", "Julho", "Agosto",
                  "Setembro", "Outubro", "Novembro", "Dezembro")


def day_to_date(day_key: Column | str) -> Column:
    col = F.col(day_key) if isinstance(day_key, str) else day_key
    return F.date_add(epoch(), col.cast("int"))


def date_to_day(date: Column | str) -> Column:
    col = F.col(date) if isinstance(date, str) else date
    return F.datediff(col, epoch()).cast("bigint")


def day_year(day_key: Column | str) -> Column:
    return F.year(day_to_date(day_key))


def day_month(day_key: Column | str) -> Column:
    return F.date_format(day_to_date(day_key), "yyyy-MM")


def jan_first_day(year: Column | str) -> Column:
    """Day key of 1 January of a year."""
    col = F.col(year) if isinstance(year, str) else year
    return date_to_day(F.make_date(col.cast("int"), F.lit(1), F.lit(1)))


def in_calendar(day_key: Column | str) -> Column:
    col = F.col(day_key) if isinstance(day_key, str) else day_key
    return col.between(CALENDAR_FIRST_KEY, CALENDAR_LAST_KEY)


def build_calendar(spark, first_key: int, last_key: int):
    """The calendar dimension for day keys first_key..last_key, one row per day.

    Generated with `spark.range`, so the rows are produced on the executors; columns follow the
    warehouse's calendar table: date, year, month, quarter, semester, Portuguese month name and the
    leap-year flag.
    """
    names = ", ".join(f"'{m}'" for m in MONTH_NAMES_PT)
    return spark.range(first_key, last_key + 1).selectExpr(
        "id AS id_tempo", f"date_add(DATE'{CALENDAR_EPOCH}', CAST(id AS INT)) AS dt_referencia"
    ).selectExpr(
        "id_tempo", "dt_referencia",
        "CAST(year(dt_referencia) AS SMALLINT) AS nu_ano",
        "CAST(month(dt_referencia) AS SMALLINT) AS nu_mes",
        "CAST(quarter(dt_referencia) AS SMALLINT) AS nu_trimestre",
        "CAST(CASE WHEN month(dt_referencia) <= 6 THEN 1 ELSE 2 END AS SMALLINT) AS nu_semestre",
        f"element_at(array({names}), month(dt_referencia)) AS ds_mes",
        "dayofyear(last_day(make_date(year(dt_referencia), 12, 1))) = 366 AS fl_ano_bissexto",
    )

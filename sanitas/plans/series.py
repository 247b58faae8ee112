"""Lasting changes of level in monthly series."""

from __future__ import annotations

import math
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from sanitas.functions.calendar import day_to_date
from sanitas.sources.warehouse import Warehouse

SHORTEST = 12
SEGMENTS = "sg_uf string, measure string, first_month string, last_month string, months int, mean double"


def segments(values: list[int], shortest: int = SHORTEST) -> list[int]:
    """Where the segments of a series begin that describe it best by their means.

    The squared deviations from the means and a price for each cut, 2 v ln(n), together are smallest; v is half
    the mean squared difference between neighbours. Each segment has at least `shortest` values. Ties go to the
    fewest cuts, then the earliest.
    """
    n = len(values)
    sums, squares = [0], [0]
    for x in values:
        sums.append(sums[-1] + x)
        squares.append(squares[-1] + x * x)
    steps = [(b - a) ** 2 for a, b in zip(values, values[1:])]
    price = sum(steps) / len(steps) * math.log(n) if steps else 0.0
    near = 1e-12 * (squares[-1] + price)
    best: dict[int, tuple[float, list[int]]] = {0: (-price, [])}
    for end in range(shortest, n + 1):
        for start in [0, *range(shortest, end - shortest + 1)]:
            if start in best:
                total = sums[end] - sums[start]
                cost = best[start][0] + price + float(squares[end] - squares[start] - Fraction(total * total, end - start))
                cuts = [*best[start][1], start]
                old = best.get(end)
                if old is None or cost < old[0] - near or cost <= old[0] + near and (len(cuts), cuts) < (len(old[1]), old[1]):
                    best[end] = (cost, cuts)
    return best[n][1] if n in best else [0]


def _breaks(months: pd.DataFrame) -> pd.DataFrame:
    """All segments of one state, from its months with admissions."""
    every = pd.period_range(months["first"].iloc[0], months["last"].iloc[0], freq="M").astype(str)
    known = months.set_index("month")
    rows = []
    for measure, unit in (("cost", 100), ("deaths", 1)):
        values = [int(known[measure].get(m, 0)) for m in every]
        starts = segments(values)
        for start, end in zip(starts, [*starts[1:], len(values)]):
            mean = sum(values[start:end]) / (end - start) / unit
            rows.append((months["sg_uf"].iloc[0], measure, every[start], every[end - 1], end - start, mean))
    return pd.DataFrame(rows, columns=["sg_uf", "measure", "first_month", "last_month", "months", "mean"])


def spend_and_death_breaks_df(wh: Warehouse) -> DataFrame:
    """Months in which a state's hospital spend or deaths changed level for good, as segments of steady level.

    Admissions are summed per state and month first, so a state's series holds one row for each month.
    """
    month = F.date_format(day_to_date("id_tempo_internacao"), "yyyy-MM")
    places = wh.dim_municipio.select("id_municipio", "id_estado").join(wh.dim_estado.select("id_estado", "sg_uf"), "id_estado")
    monthly = wh.fato_internacoes.groupBy("id_municipio", month.alias("month")).agg(
        F.sum("vl_total_internacao").alias("cost"), F.count_if("fl_obito").alias("deaths")
    ).checkpoint()
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    series = monthly.join(places, "id_municipio").groupBy("sg_uf", "month").agg(
        (F.sum("cost") * 100).cast("bigint").alias("cost"), F.sum("deaths").alias("deaths")
    )
    return series.crossJoin(F.broadcast(span)).groupBy("sg_uf").applyInPandas(_breaks, SEGMENTS)


def spend_and_death_breaks(spark: SparkSession, root: str) -> DataFrame:
    return spend_and_death_breaks_df(Warehouse(spark, root))

"""How certain the main answers are, given that municipalities differ by chance.

The municipalities are drawn anew many times, with replacement, and each answer is worked out for every redraw.
All answers follow from sums over municipalities, so the admissions are reduced to one row of sums per municipality
first. Redraws only add up those rows, and one row per redraw reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from sanitas.operators.derive import assign_surrogate_keys
from sanitas.plans import models, questions
from sanitas.session import settle
from sanitas.sources.warehouse import Warehouse

REDRAWS = 2000
SEED = 42
#: A variance below this share of the mean square is zero but for rounding.
ROUNDING = 1e-12


def _products(cells: DataFrame, columns: tuple[str, ...], prefix: str) -> DataFrame:
    """Sums of 1, of the columns and of their products per municipality, named by prefix and the two places."""
    terms = ("1D", *columns)
    return cells.groupBy("id_municipio").agg(*[
        F.expr(f"sum({a} * {b})").alias(f"{prefix}_{i}_{j}") for i, a in enumerate(terms) for j, b in enumerate(terms) if i <= j
    ])


def _covariance(row: dict[str, float], prefix: str, size: int) -> np.ndarray | None:
    """The covariance matrix of `size` columns from their sums; None without cells."""
    n = row[f"{prefix}_0_0"]
    if not n:
        return None
    mean = np.array([row[f"{prefix}_0_{i + 1}"] for i in range(size)]) / n
    square = np.array([[row[f"{prefix}_{min(i, j) + 1}_{max(i, j) + 1}"] for j in range(size)] for i in range(size)]) / n
    covariance = square - np.outer(mean, mean)
    constant = np.diag(covariance) <= ROUNDING * np.diag(square)
    covariance[constant, :] = covariance[:, constant] = 0
    return covariance


def _correlation(row: dict[str, float]) -> float | None:
    c = _covariance(row, "stay", 2)
    return None if c is None or not c[0, 0] or not c[1, 1] else c[0, 1] / np.sqrt(c[0, 0] * c[1, 1])


def _death_ratio(row: dict[str, float]) -> float | None:
    if not row["low"] or not row["served"] or not row["served_deaths"]:
        return None
    return row["low_deaths"] / row["low"] / (row["served_deaths"] / row["served"])


def _coverage_coefficient(row: dict[str, float]) -> float | None:
    k = len(models.REGRESSORS)
    c = _covariance(row, "cost", k + 1)
    if c is None or row["cost_0_0"] <= k or not np.diag(c)[:k].all():
        return None
    scale = np.sqrt(np.diag(c)[:k])
    x = c[:k, :k] / np.outer(scale, scale)
    return None if np.linalg.matrix_rank(x, tol=1e-9) < k else np.linalg.solve(x, c[:k, k] / scale)[0] / scale[0]


ANSWERS: dict[str, Callable[[dict[str, float]], float | None]] = {
    "pediatric_stay": _correlation, "chronic_mortality": _death_ratio, "coverage_cost": _coverage_coefficient,
}


def municipal_sums(wh: Warehouse) -> DataFrame:
    """One row of sums for each municipality with an admission or snapshot, numbered from 1 by id as `place`."""
    named = [t.select("id_municipio") for t in (wh.fato_internacoes, wh.fato_indicadores_sociais)]
    places = named[0].union(named[1]).where("id_municipio IS NOT NULL").distinct()
    deaths = questions.chronic_admissions(wh).groupBy("id_municipio").agg(*[
        F.count_if(F.expr(condition)).cast("double").alias(name) for name, condition in {
            "low": "cohort = 'low'", "low_deaths": "cohort = 'low' AND fl_obito",
            "served": "cohort = 'served'", "served_deaths": "cohort = 'served' AND fl_obito",
        }.items()
    ])
    sums = places
    for part in (
        _products(questions.pediatric_cells(wh), ("stay", "lack"), "stay"), deaths,
        _products(models.regression_cells(wh), (*models.REGRESSORS, "spend_per_capita"), "cost"),
    ):
        sums = sums.join(part, "id_municipio", "left")
    ordered = sums.na.fill(0.0).repartitionByRange("id_municipio").sortWithinPartitions("id_municipio")
    return settle(assign_surrogate_keys(ordered, 0, "place").drop("id_municipio"))


def certainty_of_answers_df(wh: Warehouse, redraws: int = REDRAWS) -> DataFrame:
    """Each main answer with the 2.5th and 97.5th percentile of its values over redrawn municipalities.

    Draws depend on the municipalities' order by id alone, so reruns agree. Redraws that leave an answer undefined
    don't count for it; an answer that is undefined on the whole data has neither value nor bounds.
    """
    spark, sums = wh.spark, municipal_sums(wh)
    names = [c for c in sums.columns if c != "place"]
    totals = [F.sum(c).alias(c) for c in names]
    places = sums.count()
    whole = sums.agg(*totals).na.fill(0.0).first().asDict()
    draws = spark.range(redraws * places).selectExpr(
        f"id div {max(places, 1)} AS redraw", f"pmod(xxhash64(id, {SEED}), {max(places, 1)}) + 1 AS place"
    )
    drawn = [r.asDict() for r in draws.join(sums, "place").groupBy("redraw").agg(*totals).collect()]
    rows = []
    for answer, work_out in ANSWERS.items():
        estimate, bounds = work_out(whole), (None, None)
        if estimate is not None:
            values = [v for v in map(work_out, drawn) if v is not None]
            # Sums of floating-point numbers differ in their last digits from run to run.
            estimate, *bounds = (float(f"{v:.9g}") for v in (estimate, *np.percentile(values, [2.5, 97.5])))
        rows.append((answer, estimate, *bounds))
    return spark.createDataFrame(rows, "answer string, estimate double, lower double, upper double")


def certainty_of_answers(spark: SparkSession, root: str) -> DataFrame:
    return certainty_of_answers_df(Warehouse(spark, root))

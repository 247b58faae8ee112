"""Intervals of the main answers against the answers themselves and a plain redraw of municipalities."""

from __future__ import annotations

import numpy as np
import pytest

from sanitas.plans import certainty, models, questions
from sanitas.schema import spec
from sanitas.sources.warehouse import Warehouse
from tests.warehouse_builder import write_tables


def test_estimates_equal_the_answers_and_bounds_those_of_plain_redraws(spark, sf001):
    wh = Warehouse(spark, sf001)
    found = {r.answer: r for r in certainty.certainty_of_answers_df(wh).collect()}
    assert found["pediatric_stay"].estimate == pytest.approx(questions.pediatric_stay_correlation_df(wh).first().pearson_r)
    ratio = {r.cohort: r.ratio_to_served for r in questions.chronic_mortality_ratio_df(wh).collect()}
    assert found["chronic_mortality"].estimate == pytest.approx(ratio["low"])
    terms = {r.term: r.coefficient for r in models.cost_coverage_regression_df(wh).collect()}
    assert found["coverage_cost"].estimate == pytest.approx(terms[models.REGRESSORS[0]], rel=1e-6)

    cells: dict[int, list] = {}
    for r in questions.pediatric_cells(wh).collect():
        cells.setdefault(r.id_municipio, []).append((r.stay, r.lack))
    named = wh.fato_internacoes.select("id_municipio").union(wh.fato_indicadores_sociais.select("id_municipio"))
    places = [r[0] for r in named.where("id_municipio IS NOT NULL").distinct().collect()]
    rng = np.random.default_rng(1)
    values = [
        np.corrcoef(np.array([c for p in rng.choice(places, len(places)) for c in cells.get(p, [])]).T)[0, 1] for _ in range(2000)
    ]
    low, high = np.percentile(values, [2.5, 97.5])
    assert abs(found["pediatric_stay"].lower - low) < 0.1 * (high - low)
    assert abs(found["pediatric_stay"].upper - high) < 0.1 * (high - low)


def test_without_rows_no_answer_is_defined(spark):
    names = ("fato_internacoes", "fato_indicadores_sociais", "dim_paciente", "dim_cid10_categoria", "dim_cid10_grupo")
    root = write_tables(spark, {spec(name).name: [] for name in names})
    rows = certainty.certainty_of_answers(spark, root).collect()
    assert [tuple(r) for r in rows] == [(answer, None, None, None) for answer in certainty.ANSWERS]

"""Statistical queries against brute-force computations and their stated error bounds."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from sanitas.plans import models, questions, reports
from sanitas.sources.warehouse import Warehouse


def test_regression_matches_least_squares_on_the_same_cells(spark, sf001):
    wh = Warehouse(spark, sf001)
    cells = questions.coverage_cells(wh).where(" AND ".join(f"{c} IS NOT NULL" for c in models.REGRESSORS)).collect()
    x = np.array([[1.0] + [float(r[c]) for c in models.REGRESSORS] for r in cells])
    y = np.array([float(r["spend"]) / r["nu_populacao"] for r in cells])
    expected = np.linalg.lstsq(x, y, rcond=None)[0]
    got = {r.term: r for r in models.cost_coverage_regression(spark, sf001).collect()}
    assert {r.n for r in got.values()} == {len(cells)}
    for term, value in zip(("intercept", *models.REGRESSORS), expected):
        assert np.isclose(got[term].coefficient, value, rtol=1e-6, atol=1e-9)


def test_singular_design_gives_null_coefficients(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 4.0, 5.0), (3.0, 6.0, 8.0)], "a double, b double, y double")
    rows = models.ols_from_moments(df, "y", ("a", "b")).collect()
    assert all(r.coefficient is None for r in rows) and {r.n for r in rows} == {3}


def test_risk_model_beats_the_base_rate_on_held_out_admissions(spark, sf001):
    feats = models.risk_features(Warehouse(spark, sf001))
    train, test = feats.randomSplit([0.8, 0.2], seed=7)
    model = models.risk_pipeline().fit(train)
    scored = model.transform(test).select("label", vector_to_array("probability")[1].alias("p"))
    base = train.agg(F.avg("label")).first()[0]
    loss = scored.agg(F.avg(-(F.col("label") * F.log("p") + (1 - F.col("label")) * F.log(1 - F.col("p"))))).first()[0]
    base_loss = scored.agg(F.avg(-(F.col("label") * F.log(F.lit(base)) + (1 - F.col("label")) * F.log(F.lit(1 - base))))).first()[0]
    assert loss <= base_loss + 1e-3


def test_observed_and_expected_deaths_agree_overall(spark, sf001):
    out = models.mortality_risk_model(spark, sf001).agg(F.sum("observed_deaths"), F.sum("expected_deaths")).first()
    assert abs(out[0] - out[1]) <= 0.05 * max(out[0], 1)


def test_distinct_municipalities_within_five_percent(spark, sf001):
    adm = Warehouse(spark, sf001).fato_internacoes
    exact = adm.groupBy(F.date_format(F.date_add(F.lit("2014-12-31").cast("date"), F.col("id_tempo_internacao").cast("int")), "yyyy-MM").alias("month")).agg(
        F.count_distinct("id_municipio").alias("exact"), F.count(F.lit(1)).alias("n"))
    got = reports.approx_municipalities_per_month(spark, sf001).join(exact, "month")
    assert got.where(F.abs(F.col("municipalities_approx") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0
    assert got.where(F.col("admissions") != F.col("n")).count() == 0


def test_quantiles_within_one_percent_rank_error(spark, sf001):
    wh = Warehouse(spark, sf001)
    q = {r.co_capitulo: r for r in reports.approx_cost_quantiles_by_chapter(spark, sf001).collect()}
    from sanitas.operators.joins import join_disease_hierarchy
    costs = join_disease_hierarchy(wh.fato_internacoes, wh.dim_cid10_categoria, wh.dim_cid10_grupo, wh.dim_cid10_capitulo)
    by_chapter: dict[str, list[float]] = {}
    for r in costs.select("co_capitulo", "vl_total_internacao").collect():
        by_chapter.setdefault(r[0], []).append(float(r[1]))
    for chapter, values in by_chapter.items():
        v = np.array(values)
        n = len(v)
        assert q[chapter].admissions == n
        for frac, got in ((0.5, q[chapter].p50), (0.9, q[chapter].p90), (0.99, q[chapter].p99)):
            assert (v < got).sum() <= (frac + 0.01) * n
            assert (v <= got).sum() >= (frac - 0.01) * n


def test_stay_by_group_and_band_against_exact_figures(spark, sf001):
    from sanitas.operators.joins import join_disease_hierarchy

    wh = Warehouse(spark, sf001)
    got = {(r.co_grupo, r.ds_nivel): r for r in reports.stay_by_disease_group_and_band(spark, sf001).collect()}
    adm = join_disease_hierarchy(wh.fato_internacoes.where("nu_dias_permanencia >= 0"), wh.dim_cid10_categoria, wh.dim_cid10_grupo)
    rows = reports.join_band_at_admission(adm, wh).select(
        "co_grupo", "ds_nivel", "nu_dias_permanencia").collect()
    groups: dict = {}
    for r in rows:
        groups.setdefault((r[0], r[1]), []).append(float(r[2]))
    assert set(groups) == set(got)
    for key, values in groups.items():
        v = np.array(values)
        assert got[key].admissions == len(v)
        assert np.isclose(got[key].mean_stay, v.mean())
        for frac, q in ((0.5, got[key].median_stay), (0.9, got[key].p90_stay)):
            assert (v < q).sum() <= (frac + 0.01) * len(v) and (v <= q).sum() >= (frac - 0.01) * len(v)

"""The admission forecast counts exactly and errs less than repeating last year's counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from sanitas.plans.forecast import admission_forecast_by_state, forecast_admissions
from tests.compare import duck


def test_forecast_beats_last_years_counts(spark, sf001):
    rows = admission_forecast_by_state(spark, sf001).collect()
    counted = duck(sf001).execute("""
        SELECT id_estado, strftime(DATE '2014-12-31' + CAST(id_tempo_internacao AS int), '%Y-%m') AS mes, count(*) AS n
        FROM fato_internacoes JOIN dim_municipio USING (id_municipio) JOIN dim_estado USING (id_estado) GROUP BY ALL""").fetchall()
    actual = {(state, month): n for state, month, n in counted}
    last_year = max(m for _, m in actual)[:4]
    assert len(rows) == len({(r.id_estado, r.mes) for r in rows}) == 24 * len({s for s, _ in actual})
    known = [r for r in rows if r.admissions is not None]
    assert all(r.mes[:4] == last_year and r.admissions == actual.get((r.id_estado, r.mes), 0) for r in known)
    repeated = sum(abs(r.admissions - actual.get((r.id_estado, f"{int(last_year) - 1}{r.mes[4:]}"), 0)) for r in known)
    assert sum(abs(r.admissions - r.forecast) for r in known) < repeated
    assert all(r.forecast >= 0 for r in rows)


def test_a_forecast_year_is_not_used_for_its_own_forecast(spark):
    states = spark.createDataFrame([(1,), (2,)], "id_estado long")
    past = [(1, m, 10 + m % 12) for m in range(24000, 24036)]
    forecasts = []
    for test_year in (0, 500):
        months = spark.createDataFrame([*past, *[(1, m, test_year) for m in range(24036, 24048)]], "id_estado long, month int, n long")
        forecasts.append({(r.id_estado, r.mes): round(r.forecast, 9) for r in forecast_admissions(months, states).where(F.col("admissions").isNotNull()).collect()})
    assert forecasts[0] == forecasts[1]
    assert forecasts[0][1, "2003-12"] == 21 and forecasts[0][2, "2003-12"] == 0

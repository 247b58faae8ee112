"""Loads that share one warehouse, corrections, refreshed figures, series and budgets. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sanitas.plans import allocation, deliveries, series, upkeep
from sanitas.plans.loading import register_extract
from sanitas.plans.questions import pediatric_stay_correlation_df
from sanitas.schema import spec
from sanitas.sources.warehouse import Warehouse, table_path
from sanitas.streaming.extract_stream import read_extract_stream, start_admission_stream

JANUARY, FEBRUARY, MARCH = (dt.datetime(2026, m, 1) for m in (1, 2, 3))


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_batches_and_streams_share_one_table_and_its_ids(spark, sf0001):
    target, stream = new_folder(), new_folder()
    extract = table_path(sf0001, "extrato_internacoes")
    os.symlink(extract, f"{stream}/part.parquet")
    first = register_extract(spark, sf0001, extract, target, JANUARY)["appended"].count()
    register_extract(spark, sf0001, extract, target, FEBRUARY)
    for _ in range(2):  # the second run finds nothing new
        start_admission_stream(spark, sf0001, read_extract_stream(spark, stream), target, f"{target}/_checkpoint", MARCH).awaitTermination()
    register_extract(spark, sf0001, extract, target, JANUARY)  # a repeated load

    grown = deliveries.GrownWarehouse(spark, sf0001, target)
    stored, rows = Warehouse(spark, sf0001).fato_internacoes.count(), grown.admissions
    assert rows.count() == rows.select("id_internacao").distinct().count() == stored + 3 * first
    # Every load brings the same lines, so each links the same number of them to patients and hospitals.
    links = rows.where("delivered").groupBy("dt_carga_etl").agg(*[F.count(c).alias(c) for c in ("id_paciente", "id_estabelecimento", "id_procedimento")])
    counts = [tuple(r)[1:] for r in links.collect()]
    assert len(set(counts)) == 1 and min(counts[0]) > 0
    assert rows.join(grown.patients, "id_paciente", "left_anti").where("delivered AND id_paciente IS NOT NULL").count() == 0

    wh = Warehouse(spark, sf0001)
    before = pediatric_stay_correlation_df(wh).first().admissions
    wh._cache |= {"fato_internacoes": rows.drop("delivered"), "dim_paciente": grown.patients}
    assert pediatric_stay_correlation_df(wh).first().admissions > before


def admissions(spark, rows: list[dict]):
    s = spec("fato_internacoes")
    return spark.createDataFrame([tuple(r.get(c) for c in s.column_names) for r in rows], s.ddl)


def test_corrections_rewrite_only_their_months(spark):
    path = new_folder()
    months = ["202401", "202401", "202402", "202403", None, "201913"]
    upkeep.store_by_month(admissions(spark, [{"id_internacao": i, "ds_competencia": m, "fl_obito": False} for i, m in enumerate(months)]), path)
    outcomes = spark.createDataFrame([(5, 41, True), (3, 41, None), (7, 12, False)], "id_desfecho long, co_desfecho smallint, fl_obito boolean")
    corrections = spark.createDataFrame([(0, 41), (2, 12), (3, 99), (77, 12)], "id_internacao long, co_desfecho smallint")
    files = lambda: {f"{d}/{f}" for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}
    before = files()
    for _ in range(2):
        done = upkeep.correct_outcomes(spark, path, corrections, outcomes)
        assert sorted(r[0] for r in done.collect()) == [0, 2]
        stored = {r.id_internacao: (r.ds_competencia, r.id_desfecho, r.fl_obito) for r in upkeep.stored_by_month(spark, path).collect()}
        assert stored == {0: ("202401", 3, None), 1: ("202401", None, False), 2: ("202402", 7, False), 3: ("202403", None, False),
                          4: (None, None, False), 5: ("201913", None, False)}
    untouched = {f for f in before if "202401" not in f and "202402" not in f}
    assert untouched == before & files()


def test_summaries_follow_each_batch_and_its_repetition(spark):
    path = new_folder()
    pick = random.Random(1)
    rows = [{"id_internacao": i, "id_municipio": pick.randrange(3000), "co_aih": str(pick.randrange(40_000)), "vl_total_internacao": Decimal(pick.randrange(100)),
             "dt_carga_etl": pick.choice([None, dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 28), dt.datetime(2024, 3, 1)])} for i in range(20_000)]
    load = lambda some: upkeep.add_to_summaries(admissions(spark, some), path)
    of = lambda m: [r for r in rows if r["dt_carga_etl"] and r["dt_carga_etl"].month == m]
    load(of(1)[:10])  # a first try that is replaced
    load([r for r in rows if not r["dt_carga_etl"]] + of(1))
    load(of(2))
    load(of(3))
    load(of(3))
    got = upkeep.load_summaries(spark, path).orderBy(F.col("mes_referencia").asc_nulls_first()).collect()
    assert [r.mes_referencia for r in got] == [None, "2024-01", "2024-02", "2024-03"]
    seen: list[dict] = []
    for r, new in zip(got, ([x for x in rows if not x["dt_carga_etl"]], of(1), of(2), of(3))):
        seen += new
        assert (r.registros_processados, r.admissions_to_date, r.cost_to_date) == (len(new), len(seen), sum(x["vl_total_internacao"] for x in seen))
        assert r.municipalities_to_date == pytest.approx(len({x["id_municipio"] for x in seen}), rel=0.05)
        assert r.authorisations_to_date == pytest.approx(len({x["co_aih"] for x in seen}), rel=0.05)


def test_segments_equal_the_best_of_all_cuts():
    pick = random.Random(2)
    for _ in range(150):
        n, level = pick.randint(1, 14), 0
        values = [(level := pick.choice([level, level, level, pick.randrange(9)])) + pick.randrange(3) for _ in range(n)]
        shortest = pick.choice([1, 2, 3])
        steps = [(b - a) ** 2 for a, b in zip(values, values[1:])]
        price = sum(steps) / len(steps) * math.log(n) if steps else 0
        options = []
        for k in range(n):
            for cuts in itertools.combinations(range(1, n), k):
                parts = [values[a:b] for a, b in zip([0, *cuts], [*cuts, n])]
                if k == 0 or min(map(len, parts)) >= shortest:
                    cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + k * price
                    options.append((round(cost, 9), k, cuts))
        assert series.segments(values, shortest) == [0, *min(options)[2]]


def test_breaks_cover_each_series_without_gaps(spark, sf0001):
    rows = series.spend_and_death_breaks(spark, sf0001).collect()
    span = Warehouse(spark, sf0001).fato_internacoes.selectExpr("min(id_tempo_internacao) lo", "max(id_tempo_internacao) hi").first()
    first, last = ((dt.date(2014, 12, 31) + dt.timedelta(days=d)).strftime("%Y-%m") for d in span)
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sg_uf, r.measure, r.first_month)), key=lambda r: (r.sg_uf, r.measure)):
        parts = list(group)
        assert (parts[0].first_month, parts[-1].last_month) == (first, last)
        months = lambda m: int(m[:4]) * 12 + int(m[5:])
        assert all(months(b.first_month) == months(a.last_month) + 1 for a, b in zip(parts, parts[1:]))
        assert all(p.months == months(p.last_month) - months(p.first_month) + 1 for p in parts)


def test_a_budget_is_spent_almost_as_well_as_possible(spark):
    pick = random.Random(4)
    for n in (0, 1, 9, 12):
        items = [(i, float(pick.randint(1, 30)), float(pick.choice([0, -2, pick.randint(1, 40)]))) for i in range(n)]
        chosen = allocation.choose_within_budget(spark.createDataFrame(items, "id_municipio long, cost double, avoided_cost double"), 0.4).collect()
        budget = 0.4 * sum(c for _, c, _ in items)
        best = max((sum(a for *_, a in some) for k in range(n + 1) for some in itertools.combinations(items, k) if sum(c for _, c, _ in some) <= budget), default=0)
        assert sum(r.cost for r in chosen) <= budget and len({r.id_municipio for r in chosen}) == len(chosen)
        assert best - sum(r.avoided_cost for r in chosen) <= max([0, *(a for *_, a in items)])

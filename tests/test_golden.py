"""A seven-admission warehouse whose answers are known by hand.

Municipalities 1 and 2 share the name Alfa, 3 is Beta. I10 belongs to a chronic group, A00 to a
waterborne one. Coverage snapshots: municipality 1 has 40 (2020) and 45 (2021), 2 has 30 (2020),
3 has 95 (2020) and 90 (2021). Admission 6 precedes every snapshot; admission 7 has no disease code.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from sanitas.plans import questions, warehouse_views
from tests.warehouse_builder import day, write_tables

D = Decimal


@pytest.fixture(scope="module")
def golden(spark):
    bands = [
        {"id_nivel_saneamento": 1, "ds_nivel": "Baixo", "nu_perc_min": D("0"), "nu_perc_max": D("50")},
        {"id_nivel_saneamento": 2, "ds_nivel": "Médio", "nu_perc_min": D("50"), "nu_perc_max": D("90")},
        {"id_nivel_saneamento": 3, "ds_nivel": "Alto", "nu_perc_min": D("90"), "nu_perc_max": D("100")},
    ]
    snaps = [(1, 1, 2020, "40", 1), (2, 1, 2021, "45", 1), (3, 2, 2020, "30", 1), (4, 3, 2020, "95", 3), (5, 3, 2021, "90", 3)]
    adm = [
        (1, 1, (2020, 6, 1), 1, "100.00", True),
        (2, 2, (2020, 6, 1), 1, "200.00", True),
        (3, 3, (2020, 6, 1), 1, "10.00", False),
        (4, 3, (2021, 6, 1), 2, "10.01", False),
        (5, 1, (2021, 6, 1), 2, "50.00", False),
        (6, 1, (2019, 6, 1), 2, "70.00", False),
        (7, 2, (2020, 7, 1), None, "5.00", True),
    ]
    return write_tables(spark, {
        "dim_estado": [{"id_estado": 1, "id_regiao": 1, "co_uf": 11, "sg_uf": "AA", "ds_estado": "Estado", "co_ibge_uf": "11"}],
        "dim_municipio": [
            {"id_municipio": i, "id_estado": 1, "co_ibge_7": 1000000 + i, "co_ibge_6": 100000 + i, "co_mun_res": 100000 + i,
             "ds_municipio": name, "nu_populacao": 1000}
            for i, name in ((1, "Alfa"), (2, "Alfa"), (3, "Beta"))
        ],
        "dim_cid10_capitulo": [{"id_capitulo": 1, "co_capitulo": "C01", "ds_capitulo": "x", "co_cid_inicio": "A00",
                                "co_cid_fim": "Z99", "fl_infectocontagioso": False}],
        "dim_cid10_grupo": [
            {"id_grupo": 1, "id_capitulo": 1, "co_grupo": "I10-I15", "ds_grupo": "x", "co_cid_inicio": "I10", "co_cid_fim": "I15",
             "fl_veiculacao_hidrica": False, "fl_doenca_cronica": True},
            {"id_grupo": 2, "id_capitulo": 1, "co_grupo": "A00-A09", "ds_grupo": "x", "co_cid_inicio": "A00", "co_cid_fim": "A09",
             "fl_veiculacao_hidrica": True, "fl_doenca_cronica": False},
        ],
        "dim_cid10_categoria": [
            {"id_categoria": 1, "id_grupo": 1, "co_categoria": "I10", "ds_categoria": "x", "ds_categoria_abreviada": "x"},
            {"id_categoria": 2, "id_grupo": 2, "co_categoria": "A00", "ds_categoria": "x", "ds_categoria_abreviada": "x"},
        ],
        "dim_nivel_saneamento": bands,
        "fato_indicadores_sociais": [
            {"id_indicador": i, "id_municipio": m, "id_tempo": day(y, 1, 1), "id_nivel_saneamento": b,
             "nu_perc_esgoto_tratado": D(c), "nu_populacao": 1000, "dt_carga_etl": dt.datetime(2024, 1, 1)}
            for i, m, y, c, b in snaps
        ],
        "fato_internacoes": [
            {"id_internacao": i, "id_municipio": m, "id_tempo_internacao": day(*d), "id_cid10_categoria": c,
             "vl_total_internacao": D(v), "nu_dias_permanencia": 1, "fl_obito": died}
            for i, m, d, c, v, died in adm
        ],
    })


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_view_counts_each_death_once_per_snapshot_and_merges_namesakes(spark, golden):
    assert rows(warehouse_views.chronic_mortality_by_sanitation(spark, golden)) == [("Alfa", "Baixo", 3)]


def test_aligned_view_counts_each_death_once(spark, golden):
    got = rows(warehouse_views.chronic_mortality_by_sanitation_aligned(spark, golden))
    assert got == [(1, "Alfa", "Baixo", 1), (2, "Alfa", "Baixo", 1)]


def test_benchmark_rounds_half_up(spark, golden):
    row = warehouse_views.benchmark_admission_cost(spark, golden).first()
    assert row.media_ideal == D("10.01")
    assert row.mensagem == "A economia projetada é baseada na média ideal de: 10.01"


def test_aligned_benchmark_excludes_exactly_ninety(spark, golden):
    assert warehouse_views.benchmark_admission_cost_aligned(spark, golden).first().media_ideal == D("10.00")


def test_waterborne_cost_ignores_admissions_before_any_snapshot(spark, golden):
    assert rows(questions.waterborne_cost_low_sanitation(spark, golden)) == [(1, 1, D("50.00"))]


def test_mortality_ratio_is_null_for_a_zero_served_rate(spark, golden):
    got = {r.cohort: r for r in questions.chronic_mortality_ratio(spark, golden).collect()}
    assert (got["low"].deaths, got["low"].admissions) == (2, 2)
    assert (got["served"].deaths, got["served"].admissions) == (0, 1)
    assert got["low"].ratio_to_served is None and got["served"].ratio_to_served is None


def test_benchmark_saving_counts_all_diseases(spark, golden):
    assert rows(questions.savings_at_benchmark_cost(spark, golden)) == [(4, D("355.00"), D("10.00"), D("315.00"))]

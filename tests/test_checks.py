"""Each data-quality rule catches its failing row and lets its boundary and NULL rows pass."""

from __future__ import annotations

from decimal import Decimal

from sanitas.operators import quality
from sanitas.sources.warehouse import Warehouse
from tests.warehouse_builder import write_tables

D = Decimal


def test_edge_rows(spark):
    root = write_tables(spark, {
        "fato_indicadores_sociais": [
            {"id_indicador": 1, "id_municipio": 1, "id_tempo": 1, "nu_perc_esgoto_tratado": D("0"), "ds_ano_referencia": 2000},
            {"id_indicador": 2, "id_municipio": 1, "id_tempo": 2, "nu_perc_esgoto_tratado": D("100"), "ds_ano_referencia": 2030},
            {"id_indicador": 3, "id_municipio": 1, "id_tempo": 3, "nu_perc_esgoto_tratado": None, "ds_ano_referencia": None},
            {"id_indicador": 4, "id_municipio": 1, "id_tempo": 4, "nu_perc_esgoto_tratado": D("-0.01"), "ds_ano_referencia": 1999},
            {"id_indicador": 5, "id_municipio": 1, "id_tempo": 5, "nu_perc_esgoto_tratado": D("100.01"), "ds_ano_referencia": 2031},
            {"id_indicador": 6, "id_municipio": 2, "id_tempo": 1, "nu_perc_esgoto_tratado": D("10")},
            {"id_indicador": 7, "id_municipio": 2, "id_tempo": 1, "nu_perc_esgoto_tratado": D("10")},
            {"id_indicador": 8, "id_municipio": 2, "id_tempo": 4019},
        ],
        "dim_paciente": [
            {"id_paciente": i, "nu_idade_anos": 30, "ds_sexo": sex} for i, sex in enumerate(["M", "F", "I", None, "X", "m", " M"], 1)
        ],
        "dim_desfecho_internacao": [
            {"id_desfecho": 1, "co_desfecho": 1, "ds_desfecho": "a", "fl_obito": False, "fl_alta": False, "fl_transferencia": False},
            {"id_desfecho": 2, "co_desfecho": 2, "ds_desfecho": "b", "fl_obito": True, "fl_alta": False, "fl_transferencia": False},
            {"id_desfecho": 3, "co_desfecho": 3, "ds_desfecho": "c", "fl_obito": True, "fl_alta": True, "fl_transferencia": None},
            {"id_desfecho": 4, "co_desfecho": 4, "ds_desfecho": "d", "fl_obito": True, "fl_alta": True, "fl_transferencia": False},
        ],
        "dim_municipio": [
            {"id_municipio": 1, "id_estado": 1, "co_ibge_7": 1, "co_ibge_6": 1, "co_mun_res": 1, "ds_municipio": "a",
             "nu_populacao": 99_999_999, "nu_area_km2": D("1")},
            {"id_municipio": 2, "id_estado": 1, "co_ibge_7": 2, "co_ibge_6": 2, "co_mun_res": 2, "ds_municipio": "b",
             "nu_populacao": 100_000_000, "nu_area_km2": D("1")},
            {"id_municipio": 3, "id_estado": 1, "co_ibge_7": 3, "co_ibge_6": 3, "co_mun_res": 3, "ds_municipio": "c",
             "nu_populacao": 0, "nu_area_km2": None},
        ],
        "fato_internacoes": [
            {"id_internacao": 1, "id_municipio": 1, "id_tempo_internacao": 1, "vl_total_internacao": D("1"), "nu_dias_permanencia": 0,
             "co_aih": "1234567890123", "id_cid10_categoria": None},
            {"id_internacao": 1, "id_municipio": 1, "id_tempo_internacao": 1, "vl_total_internacao": D("1"), "nu_dias_permanencia": -1,
             "co_aih": "12345678901234", "id_cid10_categoria": 77},
            {"id_internacao": 3, "id_municipio": 1, "id_tempo_internacao": 1, "vl_total_internacao": D("1"), "nu_dias_permanencia": None,
             "co_aih": None, "ds_competencia": "201913"},
        ],
        "dim_cid10_categoria": [{"id_categoria": 1, "co_categoria": "A00", "ds_categoria": "x", "ds_categoria_abreviada": "x"}],
    })
    wh = Warehouse(spark, root)
    tables = {n: wh.table(n) for n in ("fato_indicadores_sociais", "dim_paciente", "dim_desfecho_internacao", "dim_municipio",
                                       "fato_internacoes", "dim_cid10_categoria")}

    def found(check):
        return sorted((r.table_name, r.rule, r.row_key) for r in quality.check_all(tables, check).collect())

    ranges = [k for k in found("range") if k[0] == "fato_indicadores_sociais"]
    assert ranges == [
        ("fato_indicadores_sociais", "range:ds_ano_referencia", "4"), ("fato_indicadores_sociais", "range:ds_ano_referencia", "5"),
        ("fato_indicadores_sociais", "range:nu_perc_esgoto_tratado", "4"), ("fato_indicadores_sociais", "range:nu_perc_esgoto_tratado", "5"),
    ]
    assert ("dim_municipio", "range:nu_populacao", "3") in found("range")
    assert [k[2] for k in found("domain")] == ["5", "6", "7"]
    assert found("exclusive_flags") == [("dim_desfecho_internacao", "exclusive_flags", "4")]
    assert ("fato_internacoes", "range:nu_dias_permanencia", "1") in found("range")
    assert ("fato_internacoes", "not_null:nu_dias_permanencia", "3") in found("not_null")
    assert found("unique") == [
        ("fato_indicadores_sociais", "unique:id_municipio,id_tempo", "6"), ("fato_indicadores_sociais", "unique:id_municipio,id_tempo", "7"),
    ]
    assert found("primary_key") == [("fato_internacoes", "primary_key:id_internacao", "1")] * 2
    types = found("type")
    assert [k for k in types if k[1] == "type:co_aih"] == [("fato_internacoes", "type:co_aih", "1")]
    assert ("fato_internacoes", "type:ds_competencia", "3") in types
    assert [k for k in types if k[1] == "type:nu_densidade_demo"] == [("dim_municipio", "type:nu_densidade_demo", "2")]
    fks = found("foreign_key")
    assert ("fato_internacoes", "foreign_key:id_cid10_categoria", "1") in fks
    assert ("fato_indicadores_sociais", "foreign_key:id_tempo", "8") in fks
    summary = {(r.table_name, r.rule): r.violations for r in quality.data_quality_summary(tables).collect()}
    for check in quality.CHECKS:
        for t, rule, _ in found(check):
            assert summary[(t, rule)] == sum(1 for k in found(check) if k[:2] == (t, rule))


def test_validate_batch_checks_keys_against_stored_rows(spark):
    root = write_tables(spark, {
        "dim_estado": [{"id_estado": 1, "id_regiao": 1, "co_uf": 11, "sg_uf": "AA", "ds_estado": "A", "co_ibge_uf": "11"}],
        "dim_municipio": [{"id_municipio": 1, "id_estado": 1, "co_ibge_7": 1000001, "co_ibge_6": 100001, "co_mun_res": 100001,
                           "ds_municipio": "Stored"}],
    })
    wh = Warehouse(spark, root)
    # made up for the test: incoming municipalities, one reusing a stored key, two sharing a code, one without state
    batch = spark.createDataFrame(
        [(1, 1, 1000009, 100009, 100009, "Same id"), (2, 1, 1000002, 100002, 100002, "Fine"),
         (3, 1, 1000003, 100003, 100003, "Twin A"), (4, 1, 1000003, 100004, 100004, "Twin B"),
         (5, 9, 1000005, 100005, 100005, "No state")],
        "id_municipio bigint, id_estado bigint, co_ibge_7 bigint, co_ibge_6 bigint, co_mun_res bigint, ds_municipio string",
    )
    accepted, rejected = quality.validate_batch(batch, "dim_municipio", {"dim_estado": wh.dim_estado}, stored=wh.dim_municipio)
    assert [r.id_municipio for r in accepted.collect()] == [2]
    rules = {r.id_municipio: r.failed_rules for r in rejected.collect()}
    assert rules == {1: ["primary_key:id_municipio"], 3: ["unique:co_ibge_7"], 4: ["unique:co_ibge_7"], 5: ["foreign_key:id_estado"]}
    strict_accepted, strict_rejected = quality.validate_batch(batch, "dim_municipio", {"dim_estado": wh.dim_estado}, stored=wh.dim_municipio, strict=True)
    assert strict_accepted.count() == 0 and strict_rejected.count() == 5

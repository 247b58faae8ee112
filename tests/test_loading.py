"""Properties of the loading jobs: keys, defaults, flags, quarantine, idempotent writes."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sanitas.operators import derive
from sanitas.plans import blocks, loading
from sanitas.sources import reference_lists
from sanitas.sources.warehouse import SchemaMismatch, Warehouse, scan_table, table_path
from tests.warehouse_builder import write_tables

LOAD = dt.datetime(2026, 1, 1)


def test_surrogate_keys_fill_the_range_after_the_stored_maximum_whatever_the_partitioning(spark, sf0001):
    batch = blocks.ingested_extract(spark, sf0001)
    stored_max = Warehouse(spark, sf0001).fato_internacoes.agg(F.max("id_internacao")).first()[0]
    n = batch.count()
    for parts in (1, 3, 17):
        ids = [r[0] for r in derive.assign_surrogate_keys(batch.repartition(parts), stored_max, "id_internacao").select("id_internacao").collect()]
        assert sorted(ids) == list(range(stored_max + 1, stored_max + n + 1))


def test_defaults_fill_omitted_columns_only(spark):
    df = spark.createDataFrame([(1, None, None)], "id_internacao bigint, nu_dias_uti smallint, fl_obito boolean")
    out = derive.apply_defaults(df, "fato_internacoes").first()
    assert out.nu_dias_uti is None and out.fl_obito is None
    assert out.fl_internacao_eletiva is False and out.fl_gestante is False


def test_death_flag_sync_cases_and_idempotence(spark):
    outcomes = spark.createDataFrame(
        [(1, 11, "alta", False), (2, 41, "obito", True), (3, 99, "ignorado", None)],
        "id_desfecho bigint, co_desfecho smallint, ds_desfecho string, fl_obito boolean",
    )
    adm = spark.createDataFrame(
        [(1, 2, False), (2, 1, True), (3, None, True), (4, 3, True), (5, 7, False)],
        "id_internacao bigint, id_desfecho bigint, fl_obito boolean",
    )
    once = derive.sync_death_flag(adm, outcomes)
    got = dict(once.select("id_internacao", "fl_obito").collect())
    assert got == {1: True, 2: False, 3: True, 4: None, 5: False}
    twice = dict(derive.sync_death_flag(once, outcomes).select("id_internacao", "fl_obito").collect())
    assert twice == got
    touched = spark.createDataFrame([(1,)], "id_internacao bigint")
    partial = dict(derive.sync_death_flag(adm, outcomes, touched).select("id_internacao", "fl_obito").collect())
    assert partial == {1: True, 2: True, 3: True, 4: True, 5: False}


def test_quarantine_splits_every_line_and_strict_mode_rejects_the_batch(spark, sf001):
    typed = blocks.ingested_extract(spark, sf001, keep_raw=True)
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    accepted, rejected = loading.quarantine_batch(loading.validate_admissions(typed), f"{run}/a", f"{run}/q")
    total = typed.count()
    assert accepted.count() + rejected.count() == total
    assert accepted.where(F.size("failed_rules") > 0).count() == 0
    assert rejected.where(F.size("failed_rules") == 0).count() == 0
    strict_a, strict_r = loading.quarantine_batch(loading.validate_admissions(typed), f"{run}/sa", f"{run}/sq", strict=True)
    assert strict_a.count() == 0 and strict_r.count() == total


def test_registered_rows_continue_the_keys_and_follow_the_outcome(spark, sf001):
    rows = loading.register_admissions(spark, sf001, LOAD)
    stored_max = Warehouse(spark, sf001).fato_internacoes.agg(F.max("id_internacao")).first()[0]
    ids = sorted(r[0] for r in rows.select("id_internacao").collect())
    assert ids == list(range(stored_max + 1, stored_max + len(ids) + 1))
    assert rows.where(F.col("dt_carga_etl") != F.lit(LOAD)).count() == 0
    assert rows.where(F.col("id_desfecho").isNull() & (F.col("fl_obito") != F.lit(False))).count() == 0
    outcomes = Warehouse(spark, sf001).dim_desfecho_internacao.select("id_desfecho", F.col("fl_obito").alias("o"))
    mismatched = rows.join(outcomes, "id_desfecho").where(~F.col("fl_obito").eqNullSafe(F.col("o")))
    assert mismatched.count() == 0
    assert rows.where(F.col("ds_competencia") != F.date_format(F.date_add(F.lit("2014-12-31").cast("date"), F.col("id_tempo_internacao").cast("int")), "yyyyMM")).count() == 0


def test_monthly_refresh_restarts_without_appending_twice(spark, sf0001):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    extract = table_path(sf0001, "extrato_internacoes")
    first = loading.monthly_refresh_run(spark, sf0001, extract, target, LOAD).first()
    again = loading.monthly_refresh_run(spark, sf0001, extract, target, LOAD).first()
    assert first == again
    assert first.accepted + first.rejected == first.extract_lines
    assert first.appended == first.accepted
    stored = Warehouse(spark, sf0001).fato_internacoes.count()
    assert first.admissions_after == stored + first.appended


def test_load_warehouse_cascades_rejections_and_reruns_identically(spark):
    root = write_tables(spark, {
        "dim_estado": [{"id_estado": 1, "id_regiao": 1, "co_uf": 11, "sg_uf": "AA", "ds_estado": "A", "co_ibge_uf": "11"}],
        "dim_municipio": [
            {"id_municipio": 1, "id_estado": 1, "co_ibge_7": 1000001, "co_ibge_6": 100001, "co_mun_res": 100001, "ds_municipio": "Ok"},
            # made up for the test: a municipality whose state does not exist
            {"id_municipio": 2, "id_estado": 9, "co_ibge_7": 1000002, "co_ibge_6": 100002, "co_mun_res": 100002, "ds_municipio": "Orphan"},
        ],
        "fato_internacoes": [
            {"id_internacao": 1, "id_municipio": 1, "id_tempo_internacao": 10, "vl_total_internacao": Decimal("1.00"), "nu_dias_permanencia": 1, "ds_competencia": "201501"},
            {"id_internacao": 2, "id_municipio": 2, "id_tempo_internacao": 10, "vl_total_internacao": Decimal("1.00"), "nu_dias_permanencia": 1, "ds_competencia": "201501"},
            {"id_internacao": 3, "id_municipio": 1, "id_tempo_internacao": 10, "vl_total_internacao": Decimal("-1.00"), "nu_dias_permanencia": 1},
        ],
    })
    wh = Warehouse(spark, root)
    tables = {n: wh.table(n) for n in ("dim_estado", "dim_municipio", "fato_internacoes")}
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    counts = {r.table_name: (r.rows_in, r.rows_accepted, r.rows_rejected) for r in loading.load_warehouse_to(tables, target).collect()}
    assert counts == {"dim_estado": (1, 1, 0), "dim_municipio": (2, 1, 1), "fato_internacoes": (3, 1, 2)}
    again = {r.table_name: (r.rows_in, r.rows_accepted, r.rows_rejected) for r in loading.load_warehouse_to(tables, target).collect()}
    assert again == counts
    assert [r.id_internacao for r in Warehouse(spark, target).fato_internacoes.collect()] == [1]


def test_indicator_lines_without_place_or_date_go_to_quarantine(spark):
    mun = spark.createDataFrame([(1, 100001, 1000017)], "id_municipio bigint, co_ibge_6 bigint, co_ibge_7 bigint")
    lines = spark.createDataFrame([("100001", "2020-01-01"), ("100001", "soon"), ("999999", None), (None, "20200101")], "municipality_code string, reference_date string")
    found = {(r.municipality_code, r.reference_date): r.failed_rules for r in reference_lists.unplaced_indicators(lines, mun).collect()}
    assert found == {
        ("100001", "soon"): ["not_null:id_tempo"], ("999999", None): ["not_null:id_municipio", "not_null:id_tempo"],
        (None, "20200101"): ["not_null:id_municipio"],
    }


def _text(spark, columns, *rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))


def test_lists_give_linked_tables_and_set_aside_what_has_no_code(spark, tmp_path):
    target = str(tmp_path)
    place = ("1", "11", "AA", "State", "1100012", "110001", "Town", "100", "5", "true")
    flat = _text(spark, reference_lists.GEOGRAPHY_COLUMNS, place, place, (*place[:4], " ", *place[5:]))
    assert reference_lists.ingest_geography(flat, target).select("co_ibge_7", "sg_uf").collect() == [(1100012, "AA")]
    region = scan_table(spark, target, "dim_regiao_geografica").first()
    assert (region.id_regiao, region.ds_regiao, region.sg_regiao) == (1, "Norte", "N")
    assert spark.read.parquet(f"{target}/_quarantine/dim_municipio").first().failed_rules == ["not_null:co_ibge_7"]

    chapters = _text(spark, reference_lists.CHAPTER_COLUMNS, ("I", "A00", "B99", "x", "true"))
    groups = _text(spark, reference_lists.GROUP_COLUMNS, ("A00-A09", "A00", "A09", "x", "1", "0"), (" a00-a09", "A00", "A09", "x", "1", "0"))
    categories = _text(spark, reference_lists.CATEGORY_COLUMNS, ("a01 ", "x", "x", None), ("C10", "x", "x", None), (None, "x", "x", None))
    found = reference_lists.ingest_disease_codes(chapters, groups, categories, target)
    assert sorted(map(tuple, found.collect())) == [("A01", "A00-A09", "I"), ("C10", None, None)]


def test_part_files_of_another_type_are_refused(spark, tmp_path):
    path = f"{tmp_path}/dim_nivel_saneamento.parquet"
    good = "id_nivel_saneamento bigint, ds_nivel string, nu_perc_min decimal(5,2), nu_perc_max decimal(5,2), co_cor_hex string"
    spark.createDataFrame([], good).coalesce(1).write.parquet(path)
    spark.createDataFrame([(1, "x")], "id_nivel_saneamento int, ds_nivel string").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        scan_table(spark, str(tmp_path), "dim_nivel_saneamento")

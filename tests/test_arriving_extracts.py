"""Monthly loads and streams through their entry points: files that arrive, change, or hold nothing of use."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from sanitas.plans import loading
from sanitas.schema import EXTRATO_INTERNACOES
from sanitas.sources.warehouse import SchemaMismatch, Warehouse, scan_table, table_path
from sanitas.streaming import jobs
from tests.warehouse_builder import write_tables

JANUARY, FEBRUARY = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
TABLES = ("dim_cid10_categoria", "dim_cid10_grupo", "dim_municipio", "dim_desfecho_internacao", "fato_internacoes")


def warehouse(spark, source: str, parts: int | None) -> str:
    """A copy of the tables whose extract is a folder of part files, or a single file."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLES:
        os.symlink(table_path(source, name), table_path(root, name))
    if parts:
        spark.read.parquet(table_path(source, "extrato_internacoes")).repartition(parts).write.parquet(table_path(root, "extrato_internacoes"))
    else:
        shutil.copy(table_path(source, "extrato_internacoes"), table_path(root, "extrato_internacoes"))
    return root


def content(df, without=("id_internacao", "dt_carga_etl")):
    return sorted((tuple(r) for r in df.drop(*without).collect()), key=repr)


@pytest.mark.parametrize("parts", [None, 3])
def test_streams_give_the_batch_result_for_a_file_and_for_a_folder(spark, sf0001, parts):
    root = warehouse(spark, sf0001, parts)
    batch = loading.register_admissions(spark, sf0001, JANUARY)
    assert content(jobs.stream_admissions(spark, root)) == content(batch)
    lines = spark.read.parquet(table_path(root, "extrato_internacoes")).count()
    assert jobs.stream_admission_month_counts(spark, root).agg(F.sum("lines")).first()[0] == lines
    rules = loading.quarantine_admissions(spark, sf0001).select(F.explode("failed_rules").alias("rule")).groupBy("rule").count()
    assert content(jobs.stream_rejection_counts(spark, root)) == content(rules)
    assert jobs.stream_waterborne_weekly_alerts(spark, root).count() >= 0


def test_a_stream_reads_added_files_and_refuses_changed_ones(spark, sf0001):
    root = warehouse(spark, sf0001, 2)
    extract = table_path(root, "extrato_internacoes")
    count = lambda: jobs.stream_admission_month_counts(spark, root).agg(F.sum("lines")).first()[0]
    before = count()
    added = spark.read.parquet(extract).limit(10).collect()
    spark.createDataFrame(added, EXTRATO_INTERNACOES.ddl).coalesce(1).write.mode("append").parquet(extract)
    assert count() == before + 10 == count()
    first = sorted(f for f in os.listdir(extract) if f.endswith(".parquet"))[0]
    os.utime(f"{extract}/{first}", (1e9, 1e9))  # as if another file had been stored under the old name
    with pytest.raises(ValueError, match="changed after it was read"):
        count()


def test_monthly_loads_accumulate_and_repeat_without_effect(spark, sf0001):
    root = warehouse(spark, sf0001, None)
    ids = lambda df: sorted(r[0] for r in df.select("id_internacao").collect())
    january = ids(loading.register_admissions(spark, root, JANUARY))
    february = ids(loading.register_admissions(spark, root, FEBRUARY))
    stored = Warehouse(spark, root).fato_internacoes.agg(F.max("id_internacao")).first()[0]
    assert january + february == list(range(stored + 1, stored + 1 + 2 * len(january)))
    assert ids(loading.register_admissions(spark, root, JANUARY)) == january
    after = [loading.monthly_refresh(spark, root, t).first().admissions_after for t in (JANUARY, FEBRUARY, JANUARY)]
    assert after[1] == after[2] == after[0] + len(january)


@pytest.mark.parametrize("strict", [False, True])
def test_an_extract_without_an_accepted_line(spark, sf0001, strict):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = spark.read.parquet(table_path(sf0001, "extrato_internacoes"))
    if not strict:
        lines = lines.withColumn("total_cost", F.lit("N/A"))
    lines.write.parquet(f"{folder}/extract")
    out = loading.register_extract(spark, sf0001, f"{folder}/extract", f"{folder}/out", JANUARY, strict)
    assert out["appended"].count() == out["accepted"].count() == 0
    assert out["rejected"].count() == lines.count() and out["rejected"].where("size(failed_rules) = 0").count() == 0


def test_a_table_rewritten_without_a_column_is_refused(spark):
    root = write_tables(spark, {"dim_estado": [{"id_estado": 1, "sg_uf": "AA"}]})
    assert scan_table(spark, root, "dim_estado").count() == 1
    spark.createDataFrame([(1,)], "id_estado bigint").write.mode("overwrite").parquet(table_path(root, "dim_estado"))
    with pytest.raises(SchemaMismatch, match="sg_uf"):
        scan_table(spark, root, "dim_estado")

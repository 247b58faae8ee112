"""Streaming jobs: results after a stop and restart, and after a replayed batch, equal one pass."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sanitas.operators.bands import classify_codes, in_segment, range_segments
from sanitas.plans import loading
from sanitas.schema import EXTRATO_INTERNACOES
from sanitas.session import settle
from sanitas.sources.warehouse import table_path
from sanitas.streaming import extract_stream as xs

LOAD = dt.datetime(2026, 1, 1)
PARTS = 4


@pytest.fixture(scope="module")
def extract_parts(spark, sf0001):
    """The extract split into four files, written in arrival order."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.schema(EXTRATO_INTERNACOES.ddl).parquet(table_path(sf0001, "extrato_internacoes"))
    indexed = raw.withColumn("_part", (F.monotonically_increasing_id() % PARTS).cast("int"))
    paths = []
    for p in range(PARTS):
        path = f"{folder}/part-{p}"
        indexed.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, upto):
    """A source folder holding the first `upto` files (new folder per call)."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, p in enumerate(paths[:upto]):
        f = next(n for n in os.listdir(p) if n.endswith(".parquet"))
        os.link(f"{p}/{f}", f"{folder}/lines-{i}.parquet")
    return folder


def _add(folder, paths, start):
    for i, p in enumerate(paths[start:], start):
        f = next(n for n in os.listdir(p) if n.endswith(".parquet"))
        os.link(f"{p}/{f}", f"{folder}/lines-{i}.parquet")


def _forget_last_commit(checkpoint):
    """Make the stream believe its last batch never finished, as after a crash before the commit."""
    for name in (str(PARTS - 1), f".{PARTS - 1}.crc"):
        path = f"{checkpoint}/commits/{name}"
        if os.path.exists(path):
            os.remove(path)


def _content(df):
    cols = [c for c in df.columns if c not in ("id_internacao", "dt_carga_etl")]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _admission_stream(spark, root, folder, out):
    source = xs.read_extract_stream(spark, folder, max_files_per_trigger=1)
    xs.start_admission_stream(spark, root, source, out, f"{out}/_checkpoint", LOAD).awaitTermination()


def test_admission_stream_restart_and_replay_equal_one_pass(spark, sf0001, extract_parts):
    whole = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _admission_stream(spark, sf0001, _stage(extract_parts, PARTS), whole)
    one_pass = xs.streamed_admissions(spark, whole)

    folder = _stage(extract_parts, 2)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _admission_stream(spark, sf0001, folder, out)
    _add(folder, extract_parts, 2)
    _admission_stream(spark, sf0001, folder, out)
    _forget_last_commit(f"{out}/_checkpoint")
    _admission_stream(spark, sf0001, folder, out)
    restarted = xs.streamed_admissions(spark, out)

    assert _content(restarted) == _content(one_pass)
    ids = sorted(r[0] for r in restarted.select("id_internacao").collect())
    assert len(ids) == len(set(ids)) and ids == list(range(ids[0], ids[0] + len(ids)))

    batch = loading.register_admissions(spark, sf0001, LOAD)
    assert _content(restarted.select(*batch.columns)) == _content(batch)
    month = F.date_format(F.date_add(F.lit("2014-12-31").cast("date"), F.col("id_tempo_internacao").cast("int")), "yyyy-MM")
    assert sorted(restarted.groupBy(month.alias("m")).count().collect()) == sorted(batch.groupBy(month.alias("m")).count().collect())


def test_month_counts_survive_a_restart(spark, sf0001, extract_parts):
    whole = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    xs.start_month_counts(xs.read_extract_stream(spark, _stage(extract_parts, PARTS), max_files_per_trigger=1), whole, f"{whole}/_cp").awaitTermination()
    folder = _stage(extract_parts, 1)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for upto in (1, PARTS):
        if upto > 1:
            _add(folder, extract_parts, 1)
        xs.start_month_counts(xs.read_extract_stream(spark, folder, max_files_per_trigger=1), out, f"{out}/_cp").awaitTermination()
    assert sorted(xs.month_counts(spark, out).collect(), key=repr) == sorted(xs.month_counts(spark, whole).collect(), key=repr)


def test_rejection_counts_and_alerts_survive_a_replay(spark, sf0001, extract_parts):
    folder = _stage(extract_parts, PARTS)
    once = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    xs.start_rejection_counts(spark, sf0001, xs.read_extract_stream(spark, folder, max_files_per_trigger=1), once, f"{once}/_cp").awaitTermination()
    _forget_last_commit(f"{once}/_cp")
    xs.start_rejection_counts(spark, sf0001, xs.read_extract_stream(spark, folder, max_files_per_trigger=1), once, f"{once}/_cp").awaitTermination()
    batch = loading.quarantine_admissions(spark, sf0001).select(F.explode("failed_rules").alias("rule")).groupBy("rule").count()
    assert sorted(map(tuple, xs.rejection_counts(spark, once).collect())) == sorted(map(tuple, batch.collect()))

    alerts = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    xs.start_waterborne_alerts(spark, sf0001, xs.read_extract_stream(spark, folder, max_files_per_trigger=1), alerts, f"{alerts}/_cp", threshold=1).awaitTermination()
    _forget_last_commit(f"{alerts}/_cp")
    xs.start_waterborne_alerts(spark, sf0001, xs.read_extract_stream(spark, folder, max_files_per_trigger=1), alerts, f"{alerts}/_cp", threshold=1).awaitTermination()
    final = xs.waterborne_alerts(spark, alerts, threshold=1)
    raised = spark.read.parquet(f"{alerts}/alerts/batch=*").select("id_municipio", "week_start").distinct()
    assert sorted(final.select("id_municipio", "week_start").collect()) == sorted(raised.collect())
    assert final.count() > 0


def test_codes_find_their_range_by_an_equality_join(spark):
    ranges = spark.createDataFrame(
        [(1, "A00", "B99"), (2, "A10", "A19"), (3, "A15", "C05"), (4, "D", "D9Z"), (5, "D00", "D00"), (6, "Y50", "É10")],
        "id long, co_cid_inicio string, co_cid_fim string",
    )
    codes = spark.createDataFrame([(f"{first}{n:02d}",) for first in "ABCDEYZÉ" for n in range(0, 100, 5)] + [("D",), ("B",), (None,)], "code string")
    found = codes.join(F.broadcast(settle(range_segments(ranges, "id"))), in_segment("code")).select("code", "id")
    assert sorted(found.collect()) == sorted(classify_codes(codes, "code", ranges, "id", "id").collect())
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan

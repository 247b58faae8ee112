"""Plan shape: no Python in the hot path, filters and column pruning reach the scan."""

from __future__ import annotations

import pytest

from sanitas.plans import blocks, questions, warehouse_views, reports
from sanitas.schema import WAREHOUSE_TABLES


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    warehouse_views.chronic_mortality_by_sanitation, warehouse_views.benchmark_admission_cost_aligned,
    questions.savings_at_state_average, questions.waterborne_cost_low_sanitation, blocks.enrich_admissions,
    blocks.ingest_admissions, reports.rolling_municipal_spend, reports.state_spend_ranking,
])
def test_no_python_evaluation(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf0001):
    df = blocks.filter_chronic_deaths(spark, sf0001)
    text = plan_text(df)
    scan = next(line for line in text.splitlines() if "fato_internacoes" in line and "FileScan" in line)
    assert "PushedFilters: [IsNotNull(fl_obito), EqualTo(fl_obito,true)" in scan
    assert "dt_carga_etl" not in scan and "co_aih" not in scan


def test_reference_view_never_joins_admissions_to_snapshots_row_by_row(spark, sf0001):
    text = warehouse_views.chronic_mortality_by_sanitation(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("Aggregate") >= 3


@pytest.mark.parametrize("job", [
    blocks.enrich_admissions, blocks.join_disease_hierarchy, blocks.filter_chronic_deaths, reports.disease_cost_rollup,
    reports.icu_use_by_sanitation, reports.mortality_by_age_and_sanitation, reports.stay_by_disease_group_and_band,
    reports.waterborne_seasonality, reports.state_spend_ranking, questions.waterborne_cost_low_sanitation,
    questions.chronic_mortality_ratio, questions.top_infectious_spend, warehouse_views.chronic_mortality_by_sanitation,
    reports.approx_cost_quantiles_by_chapter,
])
def test_admissions_too_large_to_broadcast_are_not_shuffled_for_a_join(spark, data_folder, job):
    """With admissions over the limit and every dimension below it, joins leave the admissions in place."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1200k")
    try:
        text = plan_text(job(spark, f"{data_folder}/sf0.1"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = [part for part in text.split("SortMergeJoin")[1:]]
    assert not any("fato_internacoes" in part and "Aggregate" not in part.split("fato_internacoes")[0] for part in joins)


def test_sql_users_see_all_tables_and_both_views(spark, sf0001):
    warehouse_views.register_views(spark, sf0001)
    seen = {t.name for t in spark.catalog.listTables()}
    assert {t.name for t in WAREHOUSE_TABLES} | {"vw_mortalidade_cronica_saneamento", "vw_controle_carga_mensal"} <= seen

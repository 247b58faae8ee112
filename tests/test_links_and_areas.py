"""Linking admissions to patients and hospitals, and catchment areas, on small hand-made tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from sanitas.plans import hospitals, linking, loading
from sanitas.sources.warehouse import Warehouse


def test_every_accepted_line_is_linked_and_new_profiles_are_stored(spark, sf0001):
    wh = Warehouse(spark, sf0001)
    raw = spark.read.parquet(f"{sf0001}/extrato_internacoes.parquet")
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    linked = linking.link_admissions(raw, wh, target)
    assert linked.count() == loading.quarantine_admissions(spark, sf0001).where("accepted").count()
    assert linked.where("(id_paciente IS NULL) <> (nu_idade_anos IS NULL)").count() == 0
    patients = Warehouse(spark, target).dim_paciente
    new = linked.where("perfil_novo").select("id_paciente", *linking.PROFILE).distinct()
    highest = wh.dim_paciente.agg(F.max("id_paciente")).first()[0]
    assert new.count() == new.select("id_paciente").distinct().count() == patients.where(F.col("id_paciente") > highest).count() > 0
    assert patients.where(F.col("id_paciente") > highest).where("nu_idade_anos BETWEEN 0 AND 130 AND id_faixa_etaria IS NULL").count() == 0
    assert linked.where("id_estabelecimento IS NOT NULL").count() > 0 and linked.where("id_procedimento IS NOT NULL").count() > 0


def test_registered_admissions_are_linked_to_stored_and_new_patients(spark, sf0001):
    wh = Warehouse(spark, sf0001)
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    extract = f"{sf0001}/extrato_internacoes.parquet"
    first = loading.register_extract(spark, sf0001, extract, target, loading.DEFAULT_LOAD_TIME)
    links = sorted(map(tuple, first["appended"].select("id_internacao", "id_paciente").collect()), key=str)
    assert first["appended"].where("id_paciente IS NOT NULL").count() == first["accepted"].where("nu_idade_anos IS NOT NULL").count() > 0
    patients = loading.current_patients(wh, target)
    assert patients.count() == patients.select("id_paciente").distinct().count() > wh.dim_paciente.count()
    children = first["appended"].join(patients, "id_paciente").where("nu_idade_anos < 5").count()
    assert children == first["accepted"].where("nu_idade_anos < 5").count() > 0
    assert first["appended"].where("id_estabelecimento IS NOT NULL").count() > 0
    known = patients.count()
    again = loading.register_extract(spark, sf0001, extract, target, loading.DEFAULT_LOAD_TIME)
    assert loading.current_patients(wh, target).count() == known
    assert len(links) == again["appended"].count() and again["appended"].join(patients, "id_paciente").count() == again["appended"].where("id_paciente IS NOT NULL").count()


def test_readmissions_are_found_within_long_windows(spark):
    stays = [(1, 7, 3, 0, 10), (2, 7, 3, 80, 82), (3, 7, 3, 300, 301)]
    adm = spark.createDataFrame(stays, "id_internacao long, id_paciente long, id_municipio long, id_tempo_internacao long, id_tempo_alta long")
    found = hospitals.readmissions_df(adm.withColumn("fl_obito", F.lit(False)), 150).collect()
    assert [(r.id_internacao, r.id_internacao_anterior, r.dias_desde_alta) for r in found] == [(2, 1, 70)]


def test_areas_follow_links_over_any_number_of_steps(spark):
    facilities = spark.createDataFrame([(i, i if i < 9 else None) for i in range(1, 10)], "id_estabelecimento bigint, id_municipio bigint")
    stays = [(5, 4), (4, 3), (3, 2), (2, 2), (7, 8), (7, 6), (6, 9), (6, None), (6, 99)]
    adm = spark.createDataFrame(stays, "id_municipio bigint, id_estabelecimento bigint")
    found = {r.id_municipio: (r.admissions, r.id_municipio_destino, r.destination_share, r.id_area) for r in hospitals.hospital_catchment_areas_df(adm, facilities).collect()}
    assert found == {5: (1, 4, 1.0, 2), 4: (1, 3, 1.0, 2), 3: (1, 2, 1.0, 2), 2: (1, 2, 1.0, 2), 7: (2, 6, 0.5, 6), 6: (0, None, None, 6)}

"""Links of admissions to stored patient profiles, facilities, procedures and bed types."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sanitas.functions.text import clean, integer_text
from sanitas.operators.bands import age_band_id
from sanitas.operators.derive import assign_surrogate_keys, max_key
from sanitas.session import settle
from sanitas.sources.extract import unique_lookup
from sanitas.sources.sinks import conform
from sanitas.sources.warehouse import Warehouse

PROFILE = ("nu_idade_anos", "ds_sexo", "ds_raca_cor", "ds_escolaridade")
LINK_SOURCES = ("race", "schooling", "facility_code", "procedure_code", "bed_type_code")
LINKS = ("id_paciente", "id_estabelecimento", "id_procedimento", "id_tipo_leito")


def _with_profile_id(lines: DataFrame, profiles: DataFrame, name: str) -> DataFrame:
    """Attach `name`, the id of the equal profile, NULL being equal to NULL."""
    p = profiles.select(*[F.col(c).alias(f"_{c}") for c in PROFILE], F.col("id_paciente").alias(name))
    same = F.lit(True)
    for c in PROFILE:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return lines.join(p, same, "left").drop(*[f"_{c}" for c in PROFILE])


def attach_links(accepted: DataFrame, wh: Warehouse, patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed lines with the ids of their patient profile, facility, procedure and bed type, and the patients to add.

    `accepted` has the raw columns of `LINK_SOURCES`. Profiles that none of `patients` has get new ids. Codes that
    are missing or not listed, or whose table the warehouse doesn't have, give NULL; no line is dropped for them.
    """
    lines = settle(accepted.withColumns({
        "ds_raca_cor": clean("race"), "ds_escolaridade": clean("schooling"), "_facility": integer_text("facility_code", "bigint"),
        "_procedure": clean("procedure_code"), "_bed": clean("bed_type_code"),
    }).drop(*LINK_SOURCES))
    cleaned = patients.select("id_paciente", "nu_idade_anos", F.upper(clean("ds_sexo")).alias("ds_sexo"), *[clean(c).alias(c) for c in PROFILE[2:]])
    stored = cleaned.groupBy(*PROFILE).agg(F.min("id_paciente").alias("id_paciente"))
    unknown = _with_profile_id(lines.select(*PROFILE).where("nu_idade_anos IS NOT NULL").distinct(), stored, "known").where("known IS NULL")
    new = settle(assign_surrogate_keys(unknown.select(*PROFILE), max_key(patients, "id_paciente"), "id_paciente"))
    added = conform(new.withColumn("id_faixa_etaria", age_band_id("nu_idade_anos")), "dim_paciente")

    linked = _with_profile_id(_with_profile_id(lines, stored, "known"), new, "new")
    for code, table, stored_code, key in (
        ("_facility", wh.table_or_empty("dim_estabelecimento_saude"), "co_cnes", "id_estabelecimento"),
        ("_procedure", wh.table_or_empty("dim_procedimento"), "co_procedimento", "id_procedimento"),
        ("_bed", wh.table_or_empty("dim_tipo_leito"), "co_tipo_leito", "id_tipo_leito"),
    ):
        linked = linked.join(unique_lookup(table, stored_code, key).withColumnRenamed(stored_code, code), code, "left").drop(code)
    aged = F.col("nu_idade_anos").isNotNull()
    return linked.withColumns({
        "perfil_novo": F.col("new").isNotNull(), "id_paciente": F.when(aged, F.coalesce("known", "new")),
    }).drop("known", "new"), added

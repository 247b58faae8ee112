"""Loading jobs: validate, quarantine, append and resynchronise the warehouse.

Jobs that write take the folder to write into. The `(spark, root)` entry points read the warehouse
under `root`, write under the session's shared checkpoint folder and return what they wrote, read back from
storage. Appending jobs keep one folder for each warehouse, where loads of several months accumulate and a
repeated load replaces itself; jobs that make a whole table write it into a new folder each time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from sanitas.functions.calendar import day_to_date
from sanitas.functions.text import strip, valid_competence
from sanitas.operators import derive, quality
from sanitas.operators.snapshots import merge_snapshots
from sanitas.plans.blocks import DEFAULT_LOAD_TIME, ingested_extract
from sanitas.plans.links import LINK_SOURCES, LINKS, attach_links
from sanitas.plans.warehouse_views import monthly_load_control_df
from sanitas.schema import WAREHOUSE_TABLES, spec
from sanitas.session import job_dir, result_dir
from sanitas.sources import sinks
from sanitas.sources.extract import INGEST_COLUMNS, ingest_admissions, read_extract
from sanitas.sources.warehouse import Warehouse, table_path

SEXES = ("M", "F", "I")
AIH_WIDTH = 13

REGISTER_COLUMNS = (
    "id_internacao", "co_aih", "id_cid10_categoria", "id_municipio", "id_tempo_internacao", "id_tempo_alta",
    "vl_total_internacao", "nu_dias_permanencia", "nu_dias_uti", "id_desfecho", "fl_obito",
    "fl_internacao_eletiva", "fl_gestante", "ds_competencia", "dt_carga_etl",
)


# --- validating an extract batch ----------------------------------------------------------------


def admission_batch_rules() -> list[tuple[str, str]]:
    """(rule, SQL failure condition) for a typed extract batch; NULL passes every check but not_null."""
    sexes = ", ".join(f"'{x}'" for x in SEXES)
    return [
        ("not_null:id_municipio", "id_municipio IS NULL"),
        ("not_null:id_tempo_internacao", "id_tempo_internacao IS NULL"),
        ("not_null:vl_total_internacao", "vl_total_internacao IS NULL"),
        ("not_null:nu_dias_permanencia", "nu_dias_permanencia IS NULL"),
        ("range:vl_total_internacao", "vl_total_internacao < 0"),
        ("range:nu_dias_permanencia", "nu_dias_permanencia < 0"),
        ("range:nu_dias_uti", "nu_dias_uti < 0"),
        ("range:nu_idade_anos", "nu_idade_anos < 0"),
        ("domain:ds_sexo", f"NOT coalesce(ds_sexo IN ({sexes}), true)"),
        ("type:co_aih", f"coalesce(char_length(co_aih) > {AIH_WIDTH}, false)"),
        ("foreign_key:id_cid10_categoria", "_disease_text IS NOT NULL AND id_cid10_categoria IS NULL"),
        ("foreign_key:id_desfecho", "_outcome_text IS NOT NULL AND id_desfecho IS NULL"),
    ]


def validate_admissions(typed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Add `failed_rules` (sorted rule names) and `accepted` to a typed batch kept with its raw codes; `carry` names columns to keep."""
    rules = quality.failed_rules_column(admission_batch_rules())
    return typed.withColumn("failed_rules", rules).withColumn("accepted", F.size("failed_rules") == 0).select(
        *INGEST_COLUMNS, *carry, "failed_rules", "accepted"
    )


def quarantine_batch(validated: DataFrame, accepted_dir: str, quarantine_dir: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Write accepted rows and rejected rows (with their failed rules); return both read back.

    In `strict` mode a batch with any failing row is rejected whole, as a failed statement would be:
    every row goes to quarantine and nothing is accepted.
    """
    spark = validated.sparkSession
    if strict:
        any_bad = validated.agg(F.bool_or(~F.col("accepted")).alias("_bad"))
        spoilt = F.col("accepted") & F.coalesce(F.col("_bad"), F.lit(False))
        validated = validated.crossJoin(F.broadcast(any_bad)).withColumns({
            "failed_rules": F.when(spoilt, F.array(F.lit("batch_rejected"))).otherwise(F.col("failed_rules")),
            "accepted": F.col("accepted") & ~spoilt,
        }).drop("_bad")
    staged = validated.checkpoint(eager=True)
    sinks.write_table(staged.where("accepted"), accepted_dir)
    sinks.write_table(staged.where("NOT accepted"), quarantine_dir)
    read = spark.read.schema(staged.schema)
    return read.parquet(accepted_dir), read.parquet(quarantine_dir)


# --- registering accepted admissions -------------------------------------------------------------


def register_admissions_df(accepted: DataFrame, stored: DataFrame | int, outcomes: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Rows to append for accepted admissions: new keys, defaults, billing month, load time, death flag.

    `stored` is the stored fact (or its largest key). Keys continue after the largest stored key. The
    death flag follows the outcome when one is set (even a NULL flag) and is false otherwise. Links to
    patients and hospitals are kept where `accepted` has them.
    """
    links = [c for c in LINKS if c in accepted.columns]
    rows = accepted.select(*[c for c in INGEST_COLUMNS if c not in ("nu_idade_anos", "ds_sexo", "fl_obito")], *links)
    rows = rows.withColumn("fl_obito", F.lit(False))
    rows = derive.apply_defaults(rows, "fato_internacoes")
    rows = rows.withColumn("ds_competencia", F.date_format(day_to_date("id_tempo_internacao"), "yyyyMM"))
    rows = derive.stamp_audit_columns(rows, "fato_internacoes", load_time)
    start = stored if isinstance(stored, int) else derive.max_key(stored, "id_internacao")
    keyed = derive.assign_surrogate_keys(rows, start, "id_internacao")
    synced = derive.sync_death_flag(keyed, outcomes)
    return synced.select(*REGISTER_COLUMNS, *links)


def batch_id_for(load_time: dt.datetime) -> str:
    return "refresh-" + load_time.strftime("%Y%m%dT%H%M%S%f")


def current_patients(wh: Warehouse, target: str) -> DataFrame:
    """The stored patients, if any, and those that loads into `target` have added."""
    stored = wh.table_or_empty("dim_paciente")
    added = sinks.read_batches(wh.spark, f"{target}/dim_paciente", "dim_paciente")
    return stored if added is None else stored.unionByName(added)


def register_lines(
    raw: DataFrame, wh: Warehouse, target: str, batch: str, stored_max: int, load_time: dt.datetime, strict: bool = False
) -> dict[str, DataFrame]:
    """Ingest, validate, quarantine and append raw extract lines as one batch of the admission table under `target`.

    Running a batch again replaces it instead of appending it twice. Keys continue after the stored table, whose
    largest is `stored_max`, and every other committed batch, however it was loaded. Patient profiles that are new
    are stored first and never replaced, so a repeated load finds them again and the links of other batches stay valid.
    """
    typed = ingest_admissions(raw, wh.dim_cid10_categoria, wh.dim_municipio, wh.dim_desfecho_internacao, keep_raw=True, carry=LINK_SOURCES)
    accepted, rejected = quarantine_batch(
        validate_admissions(typed, LINK_SOURCES), f"{target}/_staging/{batch}/accepted", f"{target}/quarantine/{batch}", strict
    )
    start = sinks.first_free_key(wh.spark, target, batch, accepted.count(), stored_max)
    linked, new_patients = attach_links(accepted, wh, current_patients(wh, target))
    sinks.append_batch(new_patients, f"{target}/dim_paciente", f"{batch}-{uuid.uuid4().hex}", (), ())
    rows = register_admissions_df(linked, start, wh.dim_desfecho_internacao, load_time)
    folder = sinks.append_batch(sinks.conform(rows, "fato_internacoes"), f"{target}/fato_internacoes", batch)
    appended = wh.spark.read.schema(spec("fato_internacoes").ddl).parquet(folder)
    return {"accepted": accepted, "rejected": rejected, "appended": appended}


def register_extract(
    spark: SparkSession, root: str, extract_path: str, target: str, load_time: dt.datetime, strict: bool = False
) -> dict[str, DataFrame]:
    """Append one extract, as `register_lines` does, in a batch named for the load time."""
    wh, raw = Warehouse(spark, root), read_extract(spark, extract_path)
    stored_max = derive.max_key(wh.fato_internacoes, "id_internacao").first().max_key
    out = register_lines(raw, wh, target, batch_id_for(load_time), stored_max, load_time, strict)
    return {**out, "raw": raw, "table_dir": f"{target}/fato_internacoes"}


# --- whole-warehouse loading -------------------------------------------------------------------


def load_warehouse_to(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Validate every table parents first, write accepted rows and quarantine the rest.

    References are checked against the parent's accepted rows as written, so a rejected municipality
    also rejects its snapshots, investments and admissions. Admissions are partitioned by billing
    month (an invalid month goes to the NULL partition). Every write overwrites, so a rerun gives the
    same tables. Returns one row of counts per table.
    """
    accepted: dict[str, DataFrame] = {}
    counts = []
    for s in WAREHOUSE_TABLES:
        if s.name not in tables:
            continue
        df = tables[s.name]
        spark = df.sparkSession
        checked = quality.flag_violations(df, s.name, accepted).checkpoint(eager=True)
        good, bad = table_path(target, s.name), f"{target}/_quarantine/{s.name}"
        rows = checked.where(F.size("failed_rules") == 0).drop("failed_rules")
        if s.name == "fato_internacoes":
            sinks.write_table(rows, good, ("ds_competencia",), ("id_municipio", "id_tempo_internacao"))
        else:
            sinks.write_table(rows, good)
        sinks.write_table(checked.where(F.size("failed_rules") > 0), bad)
        accepted[s.name] = spark.read.schema(s.ddl).parquet(good)
        counts.append(
            accepted[s.name].agg(F.count(F.lit(1)).alias("rows_accepted")).crossJoin(
                spark.read.parquet(bad).agg(F.count(F.lit(1)).alias("rows_rejected"))
            ).select(
                F.lit(s.name).alias("table_name"),
                (F.col("rows_accepted") + F.col("rows_rejected")).alias("rows_in"),
                "rows_accepted", "rows_rejected",
            )
        )
    return reduce(DataFrame.unionByName, counts)


# --- jobs ----------------------------------------------------------------------------------------


def quarantine_admissions(spark: SparkSession, root: str) -> DataFrame:
    run = result_dir(spark, "quarantine_admissions")
    typed = ingested_extract(spark, root, keep_raw=True)
    accepted, rejected = quarantine_batch(validate_admissions(typed), f"{run}/accepted", f"{run}/quarantine")
    return accepted.unionByName(rejected)


def register_admissions(spark: SparkSession, root: str, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    run = job_dir(spark, "register_admissions", root)
    out = register_extract(spark, root, table_path(root, "extrato_internacoes"), run, load_time)
    return out["appended"].select(*REGISTER_COLUMNS)


def monthly_refresh_run(
    spark: SparkSession, root: str, extract_path: str, target: str, load_time: dt.datetime
) -> DataFrame:
    """Ingest, validate, append, resynchronise death flags and refresh the load-control view.

    Every step writes into `target` by overwrite (the batch folder is named for the load time), so a
    run stopped part-way and started again with the same extract and load time ends with the same
    tables and never appends a line twice.
    """
    wh = Warehouse(spark, root)
    out = register_extract(spark, root, extract_path, target, load_time)
    appended = sinks.read_batches(spark, out["table_dir"], "fato_internacoes")
    everything = wh.fato_internacoes.unionByName(appended)
    synced = derive.sync_death_flag(everything, wh.dim_desfecho_internacao)
    synced_dir = f"{target}/fato_internacoes_synced/{uuid.uuid4().hex}"
    sinks.write_table(
        synced.withColumn("_competencia", F.when(valid_competence("ds_competencia"), F.col("ds_competencia"))),
        synced_dir, ("_competencia",), ("id_municipio", "id_tempo_internacao"),
    )
    current = spark.read.schema(spec("fato_internacoes").ddl).parquet(synced_dir)
    control = monthly_load_control_df(current)
    sinks.write_table(control, f"{target}/vw_controle_carga_mensal")
    current.createOrReplaceTempView("fato_internacoes_atual")
    current_patients(wh, target).createOrReplaceTempView("dim_paciente_atual")
    spark.read.parquet(f"{target}/vw_controle_carga_mensal").createOrReplaceTempView("vw_controle_carga_mensal")
    lines = out["raw"].agg(F.count(F.lit(1)).alias("extract_lines"))
    acc = out["accepted"].agg(F.count(F.lit(1)).alias("accepted"))
    rej = out["rejected"].agg(F.count(F.lit(1)).alias("rejected"))
    app = out["appended"].agg(F.count(F.lit(1)).alias("appended"))
    after = current.agg(F.count(F.lit(1)).alias("admissions_after"))
    return lines.crossJoin(acc).crossJoin(rej).crossJoin(app).crossJoin(after)


def monthly_refresh(spark: SparkSession, root: str, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    run = job_dir(spark, "monthly_refresh", root)
    return monthly_refresh_run(spark, root, table_path(root, "extrato_internacoes"), run, load_time)


def sync_death_flag(spark: SparkSession, root: str) -> DataFrame:
    """Resynchronise every admission's death flag; the corrected table goes to a new location."""
    wh = Warehouse(spark, root)
    run = result_dir(spark, "sync_death_flag")
    synced = derive.sync_death_flag(wh.fato_internacoes, wh.dim_desfecho_internacao)
    sinks.write_table(synced, f"{run}/fato_internacoes")
    return spark.read.parquet(f"{run}/fato_internacoes").select("id_internacao", "fl_obito")


def upsert_snapshots(existing: DataFrame, incoming: DataFrame | None = None) -> DataFrame:
    """Merge reloaded snapshots into the stored ones: the latest load of each (municipality, date)."""
    both = existing if incoming is None else existing.unionByName(incoming)
    return merge_snapshots(both)


def upsert_indicator_snapshots(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    run = result_dir(spark, "upsert_indicator_snapshots")
    sinks.write_table(upsert_snapshots(wh.fato_indicadores_sociais), f"{run}/fato_indicadores_sociais")
    return spark.read.parquet(f"{run}/fato_indicadores_sociais").select(
        "id_municipio", "id_tempo", "id_indicador", "id_nivel_saneamento", "nu_perc_esgoto_tratado",
        "nu_perc_agua_tratada", "vl_renda_media_per_capita", "nu_idhm", "nu_populacao", "ds_ano_referencia",
        "dt_carga_etl",
    )


def build_investments_df(lines: DataFrame) -> DataFrame:
    """Investment lines at (municipality, day, trimmed type) grain; repeated lines are summed."""
    return lines.groupBy("id_municipio", "id_tempo", strip("ds_tipo_investimento").alias("ds_tipo_investimento")).agg(
        F.sum("vl_investimento").cast("decimal(15,2)").alias("vl_investimento"), F.count(F.lit(1)).alias("lines")
    )


def build_investments(spark: SparkSession, root: str) -> DataFrame:
    run = result_dir(spark, "build_investments")
    sinks.write_table(build_investments_df(Warehouse(spark, root).dim_investimento_infraestrutura), f"{run}/dim_investimento_infraestrutura")
    return spark.read.parquet(f"{run}/dim_investimento_infraestrutura")


def load_warehouse(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    run = result_dir(spark, "load_warehouse")
    return load_warehouse_to({s.name: wh.table(s.name) for s in WAREHOUSE_TABLES}, run)

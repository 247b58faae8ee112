"""Loading raw reference lists: geography, disease code lists and social indicators.

Inputs arrive as text (from delimited files or any text table); these jobs type them, normalise them
into the warehouse tables and write the tables parents first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sanitas.functions.calendar import date_to_day
from sanitas.functions.text import clean
from sanitas.operators.bands import sanitation_band_lookup
from sanitas.operators.derive import assign_surrogate_keys, municipality_upper_name, with_population_density
from sanitas.operators.quality import failed_rules_column
from sanitas.operators.snapshots import merge_snapshots
from sanitas.schema import spec
from sanitas.sources import sinks
from sanitas.sources.extract import resolve_municipality
from sanitas.sources.warehouse import scan_table, table_path

# Column layouts of the raw text inputs.
GEOGRAPHY_COLUMNS = (
    "region_code", "state_code", "state_abbrev", "state_name", "ibge7", "ibge6", "municipality_name",
    "population", "area_km2", "capital",
)
CHAPTER_COLUMNS = ("code", "first_code", "last_code", "description", "infectious")
GROUP_COLUMNS = ("code", "first_code", "last_code", "description", "waterborne", "chronic")
CATEGORY_COLUMNS = ("code", "description", "short_description", "notifiable")
INDICATOR_COLUMNS = ("municipality_code", "reference_date", "sewage_pct", "water_pct", "income", "hdi", "population")


def read_text_table(spark: SparkSession, path: str, columns: tuple[str, ...], sep: str = ";", encoding: str = "UTF-8") -> DataFrame:
    """A delimited text file with a header, every column read as text."""
    schema = ", ".join(f"{c} string" for c in columns)
    return spark.read.schema(schema).option("header", "true").option("sep", sep).option("encoding", encoding).csv(path)


def flag_text(c: str) -> F.Column:
    """'true'/'1'/'s'/'sim' is true, 'false'/'0'/'n'/'nao'/'não' false, anything else NULL."""
    t = F.lower(clean(c))
    return F.when(t.isin("true", "1", "s", "sim", "t", "y", "yes"), F.lit(True)).when(
        t.isin("false", "0", "n", "nao", "não", "f", "no"), F.lit(False)
    )


def code_text(c: str) -> F.Column:
    return F.upper(clean(c))


def _write_with_ids(rows: DataFrame, table: str, target: str) -> DataFrame:
    """Number the rows, write them with the table's declared columns and return the stored table."""
    keyed = rows if spec(table).key in rows.columns else assign_surrogate_keys(rows, 0, spec(table).key)
    sinks.write_table(sinks.conform(keyed, table), table_path(target, table))
    return scan_table(rows.sparkSession, target, table)


def _set_aside(lines: DataFrame, raw: DataFrame, required: tuple[str, ...], table: str, target: str) -> DataFrame:
    """The lines that have all `required` values; the others go to quarantine as given, with the reasons."""
    reasons = failed_rules_column([(f"not_null:{c}", f"{c} IS NULL") for c in required])
    marked = lines.withColumn("failed_rules", reasons)
    sinks.write_table(marked.where("size(failed_rules) > 0").select(*raw.columns, "failed_rules"), f"{target}/_quarantine/{table}")
    return marked.where("size(failed_rules) = 0").drop("failed_rules", *raw.columns)


# --- geography ---------------------------------------------------------------------------------

# The official regions: code, name, abbreviation.
REGIONS = ((1, "Norte", "N"), (2, "Nordeste", "NE"), (3, "Sudeste", "SE"), (4, "Sul", "S"), (5, "Centro-Oeste", "CO"))


def load_geography(flat: DataFrame, target: str) -> DataFrame:
    """Split a flat municipality list into region, state and municipality tables, written parents first.

    One municipality per distinct seven-digit code (repeated lines keep the lowest six-digit code's
    line) and one state per state code, however many lines name it. Regions and states take their official
    codes as ids. Lines without a municipality or state code go to quarantine.
    """
    typed = flat.select(
        "*",
        clean("region_code").try_cast("smallint").alias("co_regiao"),
        clean("state_code").try_cast("smallint").alias("co_uf"),
        code_text("state_abbrev").alias("sg_uf"),
        clean("state_name").alias("ds_estado"),
        clean("ibge7").try_cast("bigint").alias("co_ibge_7"),
        clean("ibge6").try_cast("bigint").alias("co_ibge_6"),
        F.col("municipality_name").alias("ds_municipio"),
        clean("population").try_cast("int").alias("nu_populacao"),
        clean("area_km2").try_cast("decimal(12,4)").alias("nu_area_km2"),
        flag_text("capital").alias("fl_capital"),
    )
    placed = _set_aside(typed, flat, ("co_ibge_7", "co_uf"), "dim_municipio", target)
    known = flat.sparkSession.createDataFrame(REGIONS, "co_regiao smallint, ds_regiao string, sg_regiao string")
    regions = placed.select("co_regiao").distinct().join(known, "co_regiao")
    _write_with_ids(regions.withColumn("id_regiao", F.col("co_regiao").cast("bigint")), "dim_regiao_geografica", target)
    states = placed.groupBy("co_uf").agg(F.min(F.struct("sg_uf", "ds_estado", "co_regiao")).alias("s")).select(
        F.col("co_uf").cast("bigint").alias("id_estado"), F.col("s.co_regiao").cast("bigint").alias("id_regiao"), "co_uf",
        "s.sg_uf", "s.ds_estado", F.lpad(F.col("co_uf").cast("string"), 2, "0").alias("co_ibge_uf"),
    )
    _write_with_ids(states, "dim_estado", target)
    municipalities = placed.groupBy("co_ibge_7").agg(
        F.min(F.struct("co_ibge_6", "co_uf", "ds_municipio", "nu_populacao", "nu_area_km2", "fl_capital")).alias("m")
    ).select("co_ibge_7", "m.*", F.col("m.co_ibge_6").alias("co_mun_res"), F.col("m.co_uf").cast("bigint").alias("id_estado"))
    return _write_with_ids(municipalities, "dim_municipio", target)


def ingest_geography(flat: DataFrame, target: str) -> DataFrame:
    """Write region, state and municipality tables and return the municipalities with their derived columns."""
    municipalities = with_population_density(municipality_upper_name(load_geography(flat, target)))
    states = scan_table(flat.sparkSession, target, "dim_estado").select("id_estado", "sg_uf")
    return municipalities.join(states, "id_estado", "left")


# --- disease code lists ------------------------------------------------------------------------


def _code_list(raw: DataFrame, code: str, texts: dict[str, str], flags: dict[str, str], table: str, target: str) -> DataFrame:
    """A typed code list with one row per code; lines without a code go to quarantine."""
    typed = raw.select(
        F.struct("*").alias("_line"), code_text("code").alias(code),
        *[(code_text(c) if c.endswith("_code") else clean(c)).alias(name) for name, c in texts.items()],
        *[flag_text(c).alias(name) for name, c in flags.items()],
    )
    coded = _set_aside(typed, typed.select("_line"), (code,), table, target)
    return coded.groupBy(code).agg(F.min(F.struct(*texts, *flags)).alias("r")).select(code, "r.*")


def _link(codes: DataFrame, code: str, parents: DataFrame, parent_code: str, parent_id: str) -> DataFrame:
    """Attach `parent_id` of the range holding `code`: greatest lower bound first, then the lowest parent code."""
    r = parents.select(F.col(parent_code).alias("_name"), F.col(parent_id), F.col("co_cid_inicio").alias("_lo"), F.col("co_cid_fim").alias("_hi"))
    inside = (F.col(code) >= F.col("_lo")) & (F.col(code) <= F.col("_hi"))
    pick = Window.partitionBy(code).orderBy(F.col("_lo").desc(), "_name")
    found = codes.select(code).distinct().join(r, inside).withColumn("_rank", F.row_number().over(pick)).where("_rank = 1")
    return codes.join(found.select(code, parent_id), code, "left")


def load_disease_codes(chapters: DataFrame, groups: DataFrame, categories: DataFrame, target: str) -> dict[str, DataFrame]:
    """Write the chapter, group and category tables, each linked to its parent by inclusive code range."""
    bounds = {"co_cid_inicio": "first_code", "co_cid_fim": "last_code"}
    chapter_rows = _code_list(
        chapters, "co_capitulo", {**bounds, "ds_capitulo": "description"}, {"fl_infectocontagioso": "infectious"}, "dim_cid10_capitulo", target
    )
    chapter_table = _write_with_ids(chapter_rows, "dim_cid10_capitulo", target)
    group_rows = _code_list(
        groups, "co_grupo", {**bounds, "ds_grupo": "description"}, {"fl_veiculacao_hidrica": "waterborne", "fl_doenca_cronica": "chronic"},
        "dim_cid10_grupo", target,
    )
    group_table = _write_with_ids(_link(group_rows, "co_cid_inicio", chapter_table, "co_capitulo", "id_capitulo"), "dim_cid10_grupo", target)
    category_rows = _code_list(
        categories, "co_categoria", {"ds_categoria": "description", "ds_categoria_abreviada": "short_description"},
        {"fl_notificacao_compulsoria": "notifiable"}, "dim_cid10_categoria", target,
    )
    category_table = _write_with_ids(_link(category_rows, "co_categoria", group_table, "co_grupo", "id_grupo"), "dim_cid10_categoria", target)
    return {"chapters": chapter_table, "groups": group_table, "categories": category_table}


def ingest_disease_codes(chapters: DataFrame, groups: DataFrame, categories: DataFrame, target: str) -> DataFrame:
    """Write the three disease tables with their links and return (co_categoria, co_grupo, co_capitulo)."""
    stored = load_disease_codes(chapters, groups, categories, target)
    named = stored["groups"].join(stored["chapters"].select("id_capitulo", "co_capitulo"), "id_capitulo", "left")
    return stored["categories"].join(named.select("id_grupo", "co_grupo", "co_capitulo"), "id_grupo", "left").select(
        "co_categoria", "co_grupo", "co_capitulo"
    )


# --- social indicators -------------------------------------------------------------------------


def _indicator_date() -> Column:
    text_date = clean("reference_date")
    return F.coalesce(F.try_to_date(text_date, "yyyy-MM-dd"), F.try_to_date(text_date, "yyyyMMdd"))


def unplaced_indicators(raw: DataFrame, mun: DataFrame) -> DataFrame:
    """Raw indicator lines that `normalise_indicators` leaves out, with the reasons as `failed_rules`."""
    placed = resolve_municipality(raw, "municipality_code", mun).withColumn("_day", _indicator_date())
    return placed.select(*raw.columns, F.expr("""array_compact(array(
        if(id_municipio IS NULL, 'not_null:id_municipio', NULL), if(_day IS NULL, 'not_null:id_tempo', NULL)))""").alias("failed_rules")
    ).where("size(failed_rules) > 0")


def normalise_indicators(raw: DataFrame, mun: DataFrame, bands: DataFrame | None, load_time: dt.datetime) -> DataFrame:
    """Type a raw indicator file at (municipality, date) grain, resolving codes and bands.

    Dates are ISO (yyyy-MM-dd) or compact (yyyyMMdd). Lines without a known municipality or a date are left
    out, as the grain needs both; `unplaced_indicators` has them. Repeated (municipality, date) lines
    collapse to one by the merge rule. Measures that the file lacks are NULL. Columns `line` and
    `load_time` give ids and load times of their own to the lines; otherwise lines are numbered and loaded at `load_time`.
    """
    day = _indicator_date()
    types = {
        "nu_perc_esgoto_tratado": ("sewage_pct", "decimal(5,2)"), "nu_perc_agua_tratada": ("water_pct", "decimal(5,2)"),
        "vl_renda_media_per_capita": ("income", "decimal(10,2)"), "nu_idhm": ("hdi", "decimal(5,4)"), "nu_populacao": ("population", "int"),
    }
    own_time = clean("load_time").try_cast("timestamp_ntz") if "load_time" in raw.columns else F.lit(load_time).cast("timestamp_ntz")
    typed = resolve_municipality(raw, "municipality_code", mun).select(
        "id_municipio",
        date_to_day(day).alias("id_tempo"),
        *[(clean(c) if c in raw.columns else F.lit(None)).try_cast(t).alias(name) for name, (c, t) in types.items()],
        F.year(day).cast("smallint").alias("ds_ano_referencia"),
        own_time.alias("dt_carga_etl"),
        *([clean("line").try_cast("bigint").alias("id_indicador")] if "line" in raw.columns else []),
    ).where(F.col("id_municipio").isNotNull() & F.col("id_tempo").isNotNull())
    if bands is not None:
        typed = typed.join(
            sanitation_band_lookup(typed, "nu_perc_esgoto_tratado", bands).select("nu_perc_esgoto_tratado", "id_nivel_saneamento"),
            "nu_perc_esgoto_tratado", "left",
        )
    keyed = typed if "id_indicador" in typed.columns else assign_surrogate_keys(typed, 0, "id_indicador")
    return sinks.conform(merge_snapshots(keyed), "fato_indicadores_sociais")


def ingest_social_indicators(raw: DataFrame, mun: DataFrame, bands: DataFrame | None, target: str, load_time: dt.datetime) -> DataFrame:
    """Write the indicator table, and lines that can't be placed to quarantine; return the table."""
    spark = raw.sparkSession
    sinks.write_table(unplaced_indicators(raw, mun), f"{target}/_quarantine/fato_indicadores_sociais")
    sinks.write_table(normalise_indicators(raw, mun, bands, load_time), table_path(target, "fato_indicadores_sociais"))
    return spark.read.parquet(table_path(target, "fato_indicadores_sociais"))

"""Declared warehouse schema: one specification per table drives reads, defaults and validation.

Each table keeps its surrogate primary key in the first column. Ids are stored as bigint, money as
decimals, day counts as smallint and flags as boolean. The specifications below are the single source
for the column types, required columns, unique business keys, references, numeric bounds and text
widths that the quality jobs check.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Calendar day keys: key 1 is 2015-01-01 and key 4018 is 2025-12-31.
CALENDAR_EPOCH = "2014-12-31"
CALENDAR_FIRST_KEY = 1
CALENDAR_LAST_KEY = 4018


@dataclass(frozen=True)
class Bound:
    """A numeric check `lo <= col` / `col <= hi`; strict bounds use `<`. NULL passes."""

    column: str
    lo: float | None = None
    hi: float | None = None
    lo_strict: bool = False
    hi_strict: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    required: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    references: tuple[tuple[str, str], ...] = ()
    day_keys: tuple[str, ...] = ()
    bounds: tuple[Bound, ...] = ()
    max_length: tuple[tuple[str, int], ...] = ()
    defaults: dict = field(default_factory=dict)
    audit_columns: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)


TS = "timestamp_ntz"

DIM_ESTADO = TableSpec(
    "dim_estado",
    (("id_estado", "bigint"), ("id_regiao", "bigint"), ("co_uf", "smallint"), ("sg_uf", "string"),
     ("ds_estado", "string"), ("co_ibge_uf", "string")),
    required=("id_regiao", "co_uf", "sg_uf", "ds_estado", "co_ibge_uf"),
    unique=(("co_uf",), ("sg_uf",), ("co_ibge_uf",)),
    references=(("id_regiao", "dim_regiao_geografica"),),
    max_length=(("sg_uf", 2), ("ds_estado", 50), ("co_ibge_uf", 2)),
)

DIM_CID10_CAPITULO = TableSpec(
    "dim_cid10_capitulo",
    (("id_capitulo", "bigint"), ("co_capitulo", "string"), ("ds_capitulo", "string"),
     ("co_cid_inicio", "string"), ("co_cid_fim", "string"), ("fl_infectocontagioso", "boolean"),
     ("dt_criacao", TS)),
    required=("co_capitulo", "ds_capitulo", "co_cid_inicio", "co_cid_fim"),
    unique=(("co_capitulo",),),
    max_length=(("co_capitulo", 4), ("ds_capitulo", 200), ("co_cid_inicio", 3), ("co_cid_fim", 3)),
    defaults={"fl_infectocontagioso": False},
    audit_columns=("dt_criacao",),
)

DIM_CID10_GRUPO = TableSpec(
    "dim_cid10_grupo",
    (("id_grupo", "bigint"), ("id_capitulo", "bigint"), ("co_grupo", "string"), ("ds_grupo", "string"),
     ("co_cid_inicio", "string"), ("co_cid_fim", "string"), ("fl_veiculacao_hidrica", "boolean"),
     ("fl_doenca_cronica", "boolean"), ("dt_criacao", TS)),
    required=("co_grupo", "ds_grupo", "co_cid_inicio", "co_cid_fim"),
    unique=(("co_grupo",),),
    references=(("id_capitulo", "dim_cid10_capitulo"),),
    max_length=(("co_grupo", 8), ("ds_grupo", 300), ("co_cid_inicio", 3), ("co_cid_fim", 3)),
    defaults={"fl_veiculacao_hidrica": False, "fl_doenca_cronica": False},
    audit_columns=("dt_criacao",),
)

DIM_CID10_CATEGORIA = TableSpec(
    "dim_cid10_categoria",
    (("id_categoria", "bigint"), ("id_grupo", "bigint"), ("co_categoria", "string"),
     ("ds_categoria", "string"), ("ds_categoria_abreviada", "string"),
     ("fl_notificacao_compulsoria", "boolean"), ("dt_criacao", TS)),
    required=("co_categoria", "ds_categoria", "ds_categoria_abreviada"),
    unique=(("co_categoria",),),
    references=(("id_grupo", "dim_cid10_grupo"),),
    max_length=(("co_categoria", 3), ("ds_categoria", 400), ("ds_categoria_abreviada", 100)),
    defaults={"fl_notificacao_compulsoria": False},
    audit_columns=("dt_criacao",),
)

DIM_NIVEL_SANEAMENTO = TableSpec(
    "dim_nivel_saneamento",
    (("id_nivel_saneamento", "bigint"), ("ds_nivel", "string"), ("nu_perc_min", "decimal(5,2)"),
     ("nu_perc_max", "decimal(5,2)"), ("co_cor_hex", "string")),
    required=("ds_nivel", "nu_perc_min"),
    unique=(("ds_nivel",),),
    bounds=(Bound("nu_perc_min", lo=0), Bound("nu_perc_max", hi=100)),
    max_length=(("ds_nivel", 30), ("co_cor_hex", 7)),
)

DIM_DESFECHO_INTERNACAO = TableSpec(
    "dim_desfecho_internacao",
    (("id_desfecho", "bigint"), ("co_desfecho", "smallint"), ("ds_desfecho", "string"),
     ("fl_obito", "boolean"), ("fl_alta", "boolean"), ("fl_transferencia", "boolean")),
    required=("co_desfecho", "ds_desfecho"),
    unique=(("co_desfecho",),),
    max_length=(("ds_desfecho", 60),),
    defaults={"fl_obito": False, "fl_alta": False, "fl_transferencia": False},
)

DIM_PACIENTE = TableSpec(
    "dim_paciente",
    (("id_paciente", "bigint"), ("id_faixa_etaria", "bigint"), ("nu_idade_anos", "smallint"),
     ("ds_sexo", "string"), ("ds_raca_cor", "string"), ("ds_escolaridade", "string"), ("dt_criacao", TS)),
    required=("nu_idade_anos",),
    references=(("id_faixa_etaria", "dim_faixa_etaria"),),
    bounds=(Bound("nu_idade_anos", lo=0),),
    max_length=(("ds_sexo", 1), ("ds_raca_cor", 30), ("ds_escolaridade", 50)),
    audit_columns=("dt_criacao",),
)

DIM_MUNICIPIO = TableSpec(
    "dim_municipio",
    (("id_municipio", "bigint"), ("id_estado", "bigint"), ("id_regiao_saude", "bigint"),
     ("co_ibge_7", "bigint"), ("co_ibge_6", "bigint"), ("co_mun_res", "bigint"), ("ds_municipio", "string"),
     ("nu_populacao", "int"), ("nu_area_km2", "decimal(12,4)"), ("fl_capital", "boolean"),
     ("dt_criacao", TS), ("dt_atualizacao", TS)),
    required=("id_estado", "co_ibge_7", "co_ibge_6", "co_mun_res", "ds_municipio"),
    unique=(("co_ibge_7",), ("co_ibge_6",), ("co_mun_res",)),
    references=(("id_estado", "dim_estado"), ("id_regiao_saude", "dim_regiao_saude")),
    bounds=(Bound("nu_populacao", lo=0, lo_strict=True), Bound("nu_area_km2", lo=0, lo_strict=True)),
    max_length=(("ds_municipio", 100),),
    defaults={"fl_capital": False},
    audit_columns=("dt_criacao", "dt_atualizacao"),
)

FATO_INDICADORES_SOCIAIS = TableSpec(
    "fato_indicadores_sociais",
    (("id_indicador", "bigint"), ("id_municipio", "bigint"), ("id_tempo", "bigint"),
     ("id_nivel_saneamento", "bigint"), ("nu_perc_esgoto_tratado", "decimal(5,2)"),
     ("nu_perc_agua_tratada", "decimal(5,2)"), ("vl_renda_media_per_capita", "decimal(10,2)"),
     ("nu_idhm", "decimal(5,4)"), ("nu_populacao", "int"), ("ds_ano_referencia", "smallint"),
     ("dt_carga_etl", TS)),
    required=("id_municipio", "id_tempo"),
    unique=(("id_municipio", "id_tempo"),),
    references=(("id_municipio", "dim_municipio"), ("id_nivel_saneamento", "dim_nivel_saneamento")),
    day_keys=("id_tempo",),
    bounds=(Bound("nu_perc_esgoto_tratado", lo=0, hi=100), Bound("nu_perc_agua_tratada", lo=0, hi=100),
            Bound("nu_idhm", lo=0, hi=1), Bound("nu_populacao", lo=0, lo_strict=True),
            Bound("ds_ano_referencia", lo=2000, hi=2030)),
    audit_columns=("dt_carga_etl",),
)

DIM_INVESTIMENTO_INFRAESTRUTURA = TableSpec(
    "dim_investimento_infraestrutura",
    (("id_investimento", "bigint"), ("id_municipio", "bigint"), ("id_tempo", "bigint"),
     ("ds_tipo_investimento", "string"), ("vl_investimento", "decimal(15,2)")),
    required=("id_municipio", "id_tempo", "ds_tipo_investimento", "vl_investimento"),
    unique=(("id_municipio", "id_tempo", "ds_tipo_investimento"),),
    references=(("id_municipio", "dim_municipio"),),
    day_keys=("id_tempo",),
    bounds=(Bound("vl_investimento", lo=0),),
    max_length=(("ds_tipo_investimento", 80),),
)

FATO_INTERNACOES = TableSpec(
    "fato_internacoes",
    (("id_internacao", "bigint"), ("id_cid10_categoria", "bigint"), ("id_municipio", "bigint"),
     ("id_tempo_internacao", "bigint"), ("id_tempo_alta", "bigint"), ("id_paciente", "bigint"),
     ("id_estabelecimento", "bigint"), ("id_procedimento", "bigint"), ("id_desfecho", "bigint"),
     ("id_tipo_leito", "bigint"), ("vl_total_internacao", "decimal(12,2)"),
     ("nu_dias_permanencia", "smallint"), ("nu_dias_uti", "smallint"), ("fl_obito", "boolean"),
     ("fl_internacao_eletiva", "boolean"), ("fl_gestante", "boolean"), ("co_aih", "string"),
     ("ds_competencia", "string"), ("dt_carga_etl", TS)),
    required=("id_municipio", "id_tempo_internacao", "vl_total_internacao", "nu_dias_permanencia"),
    references=(("id_municipio", "dim_municipio"), ("id_cid10_categoria", "dim_cid10_categoria"),
                ("id_paciente", "dim_paciente"), ("id_desfecho", "dim_desfecho_internacao"),
                ("id_estabelecimento", "dim_estabelecimento_saude"), ("id_procedimento", "dim_procedimento"),
                ("id_tipo_leito", "dim_tipo_leito")),
    day_keys=("id_tempo_internacao", "id_tempo_alta"),
    bounds=(Bound("vl_total_internacao", lo=0), Bound("nu_dias_permanencia", lo=0),
            Bound("nu_dias_uti", lo=0)),
    max_length=(("co_aih", 13),),
    defaults={"nu_dias_uti": 0, "fl_obito": False, "fl_internacao_eletiva": False, "fl_gestante": False},
    audit_columns=("dt_carga_etl",),
)

# The raw admission extract: every column arrives as text, in arrival order.
EXTRATO_INTERNACOES = TableSpec(
    "extrato_internacoes",
    tuple((c, "string") for c in (
        "aih", "disease_code", "municipality_code", "admission_date", "discharge_date", "stay_days", "age",
        "sex", "total_cost", "procedure_code", "outcome_code", "facility_code", "bed_type_code", "icu_days",
        "race", "schooling")),
)


EXTRATO_INVESTIMENTOS = TableSpec(
    "extrato_investimentos", tuple((c, "string") for c in ("municipality_code", "investment_date", "investment_type", "amount"))
)


# Further tables of the warehouse, which a store may lack. Their specifications let the same
# readers, checks and loaders handle them when they are loaded; references to them are only checked
# when they are supplied.
DIM_REGIAO_GEOGRAFICA = TableSpec(
    "dim_regiao_geografica",
    (("id_regiao", "bigint"), ("co_regiao", "smallint"), ("ds_regiao", "string"), ("sg_regiao", "string")),
    required=("co_regiao", "ds_regiao", "sg_regiao"),
    unique=(("co_regiao",), ("sg_regiao",)),
    max_length=(("ds_regiao", 20), ("sg_regiao", 2)),
)

DIM_REGIAO_SAUDE = TableSpec(
    "dim_regiao_saude",
    (("id_regiao_saude", "bigint"), ("id_estado", "bigint"), ("co_regiao_saude", "int"), ("ds_regiao_saude", "string"),
     ("ds_tipo_regiao", "string")),
    required=("id_estado", "co_regiao_saude", "ds_regiao_saude"),
    unique=(("id_estado", "co_regiao_saude"),),
    references=(("id_estado", "dim_estado"),),
    max_length=(("ds_regiao_saude", 150), ("ds_tipo_regiao", 50)),
)

DIM_TEMPO = TableSpec(
    "dim_tempo",
    (("id_tempo", "bigint"), ("dt_referencia", "date"), ("nu_ano", "smallint"), ("nu_mes", "smallint"),
     ("nu_trimestre", "smallint"), ("nu_semestre", "smallint"), ("ds_mes", "string"), ("fl_ano_bissexto", "boolean")),
    required=("dt_referencia", "nu_ano", "ds_mes", "fl_ano_bissexto"),
    unique=(("dt_referencia",),),
    bounds=(Bound("nu_mes", lo=1, hi=12), Bound("nu_trimestre", lo=1, hi=4), Bound("nu_semestre", lo=1, hi=2)),
    max_length=(("ds_mes", 15),),
)

DIM_FAIXA_ETARIA = TableSpec(
    "dim_faixa_etaria",
    (("id_faixa_etaria", "bigint"), ("ds_faixa_etaria", "string"), ("nu_idade_min", "smallint"),
     ("nu_idade_max", "smallint"), ("ds_grupo_etario", "string")),
    required=("ds_faixa_etaria", "nu_idade_min", "nu_idade_max", "ds_grupo_etario"),
    unique=(("ds_faixa_etaria",),),
    bounds=(Bound("nu_idade_min", lo=0),),
    max_length=(("ds_faixa_etaria", 30), ("ds_grupo_etario", 30)),
)

DIM_ESTABELECIMENTO_SAUDE = TableSpec(
    "dim_estabelecimento_saude",
    (("id_estabelecimento", "bigint"), ("id_municipio", "bigint"), ("co_cnes", "bigint"), ("ds_estabelecimento", "string"),
     ("ds_natureza_juridica", "string"), ("ds_tipo_unidade", "string"), ("nu_leitos_sus", "smallint"), ("fl_ativo", "boolean")),
    required=("co_cnes", "ds_estabelecimento"),
    unique=(("co_cnes",),),
    references=(("id_municipio", "dim_municipio"),),
    max_length=(("ds_estabelecimento", 200), ("ds_natureza_juridica", 80), ("ds_tipo_unidade", 80)),
    defaults={"fl_ativo": True},
)

DIM_TIPO_LEITO = TableSpec(
    "dim_tipo_leito",
    (("id_tipo_leito", "bigint"), ("co_tipo_leito", "string"), ("ds_tipo_leito", "string"), ("fl_critico", "boolean")),
    required=("co_tipo_leito", "ds_tipo_leito"),
    unique=(("co_tipo_leito",),),
    max_length=(("co_tipo_leito", 10), ("ds_tipo_leito", 80)),
    defaults={"fl_critico": False},
)

DIM_PROCEDIMENTO = TableSpec(
    "dim_procedimento",
    (("id_procedimento", "bigint"), ("co_procedimento", "string"), ("ds_procedimento", "string"),
     ("vl_referencia_sus", "decimal(10,2)"), ("fl_alto_custo", "boolean")),
    required=("co_procedimento", "ds_procedimento"),
    unique=(("co_procedimento",),),
    bounds=(Bound("vl_referencia_sus", lo=0),),
    max_length=(("co_procedimento", 10), ("ds_procedimento", 300)),
    defaults={"fl_alto_custo": False},
)

OPTIONAL_TABLES: tuple[TableSpec, ...] = (
    DIM_REGIAO_GEOGRAFICA, DIM_REGIAO_SAUDE, DIM_TEMPO, DIM_FAIXA_ETARIA, DIM_ESTABELECIMENTO_SAUDE,
    DIM_TIPO_LEITO, DIM_PROCEDIMENTO,
)

# Supplied warehouse tables in load order: parents before children.
WAREHOUSE_TABLES: tuple[TableSpec, ...] = (
    DIM_ESTADO,
    DIM_CID10_CAPITULO,
    DIM_CID10_GRUPO,
    DIM_CID10_CATEGORIA,
    DIM_NIVEL_SANEAMENTO,
    DIM_DESFECHO_INTERNACAO,
    DIM_PACIENTE,
    DIM_MUNICIPIO,
    FATO_INDICADORES_SOCIAIS,
    DIM_INVESTIMENTO_INFRAESTRUTURA,
    FATO_INTERNACOES,
)

SPECS: dict[str, TableSpec] = {s.name: s for s in WAREHOUSE_TABLES + OPTIONAL_TABLES + (EXTRATO_INTERNACOES, EXTRATO_INVESTIMENTOS)}


def spec(name: str) -> TableSpec:
    try:
        return SPECS[name.lower()]
    except KeyError as exc:
        raise KeyError(f"unknown warehouse table {name!r}") from exc

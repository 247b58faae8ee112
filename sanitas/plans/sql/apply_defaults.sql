WITH cat AS (SELECT co_categoria, min(id_categoria) AS id_categoria FROM dim_cid10_categoria GROUP BY co_categoria),
out AS (SELECT co_desfecho, min_by(id_desfecho, id_desfecho) AS id_desfecho, min_by(fl_obito, id_desfecho) AS fl_obito
        FROM dim_desfecho_internacao GROUP BY co_desfecho),
m6 AS (SELECT co_ibge_6 AS code, min(id_municipio) AS id_municipio FROM dim_municipio GROUP BY co_ibge_6),
m7 AS (SELECT co_ibge_7 AS code, min(id_municipio) AS id_municipio FROM dim_municipio GROUP BY co_ibge_7),
typed AS (
    SELECT
        NULLIF(trim(aih), '') AS co_aih,
        NULLIF(substr(replace(upper(trim(disease_code)), '.', ''), 1, 3), '') AS code3,
        NULLIF(trim(disease_code), '') AS disease_text,
        trim(municipality_code) AS mun_text,
        CASE WHEN regexp_full_match(trim(admission_date), '[0-9]{8}')
             THEN CAST(try_strptime(trim(admission_date), '%Y%m%d') AS DATE) END AS d_in,
        CASE WHEN regexp_full_match(trim(discharge_date), '[0-9]{8}')
             THEN CAST(try_strptime(trim(discharge_date), '%Y%m%d') AS DATE) END AS d_out,
        CASE WHEN regexp_full_match(trim(age), '-?[0-9]+') THEN TRY_CAST(trim(age) AS SMALLINT) END AS nu_idade_anos,
        upper(NULLIF(trim(sex), '')) AS ds_sexo,
        CASE WHEN regexp_full_match(trim(total_cost), '-?[0-9]+([.][0-9]{1,2})?')
             THEN TRY_CAST(trim(total_cost) AS DECIMAL(12,2)) END AS vl_total_internacao,
        CASE WHEN regexp_full_match(trim(stay_days), '-?[0-9]+') THEN TRY_CAST(trim(stay_days) AS SMALLINT) END AS nu_dias_permanencia,
        CASE WHEN regexp_full_match(trim(icu_days), '-?[0-9]+') THEN TRY_CAST(trim(icu_days) AS SMALLINT) END AS nu_dias_uti,
        NULLIF(trim(outcome_code), '') AS outcome_text,
        CASE WHEN regexp_full_match(trim(outcome_code), '-?[0-9]+') THEN TRY_CAST(trim(outcome_code) AS INTEGER) END AS outcome_int,
        aih, disease_code, municipality_code, admission_date
    FROM extrato_internacoes
),
ingested AS (
    SELECT t.co_aih, cat.id_categoria AS id_cid10_categoria,
           CASE WHEN regexp_full_match(t.mun_text, '[0-9]{6}') THEN m6.id_municipio
                WHEN regexp_full_match(t.mun_text, '[0-9]{7}') THEN m7.id_municipio END AS id_municipio,
           CAST(t.d_in - DATE '2014-12-31' AS BIGINT) AS id_tempo_internacao,
           CAST(t.d_out - DATE '2014-12-31' AS BIGINT) AS id_tempo_alta,
           t.nu_idade_anos, t.ds_sexo, t.vl_total_internacao, t.nu_dias_permanencia, t.nu_dias_uti,
           out.id_desfecho, out.fl_obito, t.disease_text, t.outcome_text
    FROM typed t
    LEFT JOIN cat ON t.code3 = cat.co_categoria
    LEFT JOIN out ON t.outcome_int = out.co_desfecho
    LEFT JOIN m6 ON regexp_full_match(t.mun_text, '[0-9]{6}') AND TRY_CAST(t.mun_text AS BIGINT) = m6.code
    LEFT JOIN m7 ON regexp_full_match(t.mun_text, '[0-9]{7}') AND TRY_CAST(t.mun_text AS BIGINT) = m7.code
)
SELECT co_aih, id_cid10_categoria, id_municipio, id_tempo_internacao, id_tempo_alta, nu_idade_anos, ds_sexo,
       vl_total_internacao, nu_dias_permanencia, nu_dias_uti, id_desfecho, fl_obito, false AS fl_internacao_eletiva, false AS fl_gestante FROM ingested

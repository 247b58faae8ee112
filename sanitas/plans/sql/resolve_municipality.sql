WITH codes AS (SELECT DISTINCT municipality_code FROM extrato_internacoes WHERE municipality_code IS NOT NULL),
kinds AS (
    SELECT municipality_code,
           CASE WHEN regexp_full_match(trim(municipality_code), '[0-9]{6}') THEN 'ibge6'
                WHEN regexp_full_match(trim(municipality_code), '[0-9]{7}') THEN 'ibge7' END AS code_kind
    FROM codes
)
SELECT k.municipality_code, k.code_kind,
       CASE k.code_kind
           WHEN 'ibge6' THEN (SELECT min(id_municipio) FROM dim_municipio m WHERE m.co_ibge_6 = TRY_CAST(trim(k.municipality_code) AS BIGINT))
           WHEN 'ibge7' THEN (SELECT min(id_municipio) FROM dim_municipio m WHERE m.co_ibge_7 = TRY_CAST(trim(k.municipality_code) AS BIGINT))
       END AS id_municipio
FROM kinds k

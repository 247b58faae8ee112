WITH merged AS (
    SELECT * FROM fato_indicadores_sociais
    QUALIFY row_number() OVER (PARTITION BY id_municipio, id_tempo
                               ORDER BY dt_carga_etl DESC NULLS LAST, id_indicador DESC) = 1
),
at_admission AS (
    SELECT a.*, s.id_indicador AS s_id_indicador, s.id_tempo AS s_id_tempo,
           s.nu_perc_esgoto_tratado AS s_cov, s.id_nivel_saneamento AS s_band
    FROM fato_internacoes a
    ASOF LEFT JOIN merged s ON a.id_municipio = s.id_municipio AND a.id_tempo_internacao >= s.id_tempo
),
kept AS (
    SELECT a.* FROM at_admission a JOIN dim_paciente p ON a.id_paciente = p.id_paciente
    WHERE p.nu_idade_anos BETWEEN 0 AND 12 AND a.nu_dias_permanencia IS NOT NULL AND a.s_cov IS NOT NULL
),
cells AS (
    SELECT id_municipio, s_id_indicador, avg(CAST(nu_dias_permanencia AS DOUBLE)) AS stay,
           100 - CAST(max(s_cov) AS DOUBLE) AS lack, count(*) AS n
    FROM kept GROUP BY id_municipio, s_id_indicador
)
SELECT count(*) AS cells, coalesce(sum(n), 0) AS admissions,
       CASE WHEN count(*) >= 2 AND stddev_samp(stay) > 0 AND stddev_samp(lack) > 0 THEN corr(stay, lack) END AS pearson_r
FROM cells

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
c AS (
    SELECT CASE WHEN a.s_cov < 50 THEN 'low' WHEN a.s_cov > 90 THEN 'served' ELSE 'mid' END AS cohort,
           count(*) AS admissions, count(*) FILTER (WHERE a.fl_obito) AS deaths
    FROM at_admission a
    JOIN dim_cid10_categoria cat ON a.id_cid10_categoria = cat.id_categoria
    JOIN dim_cid10_grupo g ON cat.id_grupo = g.id_grupo
    WHERE g.fl_doenca_cronica AND a.s_cov IS NOT NULL GROUP BY 1
)
SELECT cohort, admissions, deaths, deaths / admissions AS death_rate,
       (deaths / admissions) / NULLIF((SELECT deaths / admissions FROM c WHERE cohort = 'served'), 0) AS ratio_to_served
FROM c

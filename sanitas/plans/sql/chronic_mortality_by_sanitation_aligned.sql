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
)
SELECT a.id_municipio, m.ds_municipio, ns.ds_nivel, count(*) AS total_obitos
FROM at_admission a
JOIN dim_cid10_categoria c ON a.id_cid10_categoria = c.id_categoria
JOIN dim_cid10_grupo g ON c.id_grupo = g.id_grupo
JOIN dim_municipio m ON a.id_municipio = m.id_municipio
JOIN dim_nivel_saneamento ns ON a.s_band = ns.id_nivel_saneamento
WHERE g.fl_doenca_cronica AND a.fl_obito
GROUP BY a.id_municipio, m.ds_municipio, ns.ds_nivel

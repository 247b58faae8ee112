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
band_of AS (
    SELECT v.c, b.id_nivel_saneamento, b.ds_nivel
    FROM (SELECT DISTINCT s_cov AS c FROM at_admission WHERE s_cov IS NOT NULL) v
    JOIN dim_nivel_saneamento b
      ON v.c >= b.nu_perc_min AND (b.nu_perc_max IS NULL OR v.c < b.nu_perc_max OR (b.nu_perc_max = 100 AND v.c <= 100))
    QUALIFY row_number() OVER (PARTITION BY v.c ORDER BY b.nu_perc_min DESC, b.id_nivel_saneamento) = 1
)
SELECT a.id_internacao, m.ds_municipio, e.sg_uf, c.co_categoria, g.co_grupo, ch.co_capitulo,
       p.nu_idade_anos, p.ds_sexo, d.ds_desfecho, (DATE '2014-12-31' + CAST(a.id_tempo_internacao AS INTEGER)) AS dt_internacao,
       a.s_cov AS nu_perc_esgoto_tratado, b.ds_nivel, a.vl_total_internacao, a.fl_obito
FROM at_admission a
LEFT JOIN dim_municipio m ON a.id_municipio = m.id_municipio
LEFT JOIN dim_estado e ON m.id_estado = e.id_estado
LEFT JOIN dim_cid10_categoria c ON a.id_cid10_categoria = c.id_categoria
LEFT JOIN dim_cid10_grupo g ON c.id_grupo = g.id_grupo
LEFT JOIN dim_cid10_capitulo ch ON g.id_capitulo = ch.id_capitulo
LEFT JOIN dim_paciente p ON a.id_paciente = p.id_paciente
LEFT JOIN dim_desfecho_internacao d ON a.id_desfecho = d.id_desfecho
LEFT JOIN band_of b ON a.s_cov = b.c

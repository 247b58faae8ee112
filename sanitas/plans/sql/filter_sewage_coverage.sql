SELECT id_indicador, id_municipio, id_tempo, nu_perc_esgoto_tratado,
       CASE WHEN nu_perc_esgoto_tratado > 90 THEN 'served' ELSE 'low' END AS cohort
FROM fato_indicadores_sociais
WHERE nu_perc_esgoto_tratado > 90 OR nu_perc_esgoto_tratado < 50

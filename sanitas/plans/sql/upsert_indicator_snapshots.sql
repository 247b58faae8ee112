WITH merged AS (
    SELECT * FROM fato_indicadores_sociais
    QUALIFY row_number() OVER (PARTITION BY id_municipio, id_tempo
                               ORDER BY dt_carga_etl DESC NULLS LAST, id_indicador DESC) = 1
)
SELECT id_municipio, id_tempo, id_indicador, id_nivel_saneamento, nu_perc_esgoto_tratado, nu_perc_agua_tratada,
       vl_renda_media_per_capita, nu_idhm, nu_populacao, ds_ano_referencia, dt_carga_etl
FROM merged

SELECT f.id_internacao, s.id_indicador, s.nu_perc_esgoto_tratado, s.id_nivel_saneamento
FROM fato_internacoes f JOIN fato_indicadores_sociais s ON f.id_municipio = s.id_municipio

WITH band_of AS (
    SELECT v.c, b.id_nivel_saneamento, b.ds_nivel
    FROM (SELECT DISTINCT nu_perc_esgoto_tratado AS c FROM fato_indicadores_sociais WHERE nu_perc_esgoto_tratado IS NOT NULL) v
    JOIN dim_nivel_saneamento b
      ON v.c >= b.nu_perc_min AND (b.nu_perc_max IS NULL OR v.c < b.nu_perc_max OR (b.nu_perc_max = 100 AND v.c <= 100))
    QUALIFY row_number() OVER (PARTITION BY v.c ORDER BY b.nu_perc_min DESC, b.id_nivel_saneamento) = 1
)
SELECT s.id_indicador, b.id_nivel_saneamento, b.ds_nivel
FROM fato_indicadores_sociais s LEFT JOIN band_of b ON s.nu_perc_esgoto_tratado = b.c

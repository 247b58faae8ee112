WITH merged AS (
    SELECT * FROM fato_indicadores_sociais
    QUALIFY row_number() OVER (PARTITION BY id_municipio, id_tempo
                               ORDER BY dt_carga_etl DESC NULLS LAST, id_indicador DESC) = 1
),
band_of AS (
    SELECT v.c, b.id_nivel_saneamento, b.ds_nivel
    FROM (SELECT DISTINCT nu_perc_esgoto_tratado AS c FROM merged WHERE nu_perc_esgoto_tratado IS NOT NULL) v
    JOIN dim_nivel_saneamento b
      ON v.c >= b.nu_perc_min AND (b.nu_perc_max IS NULL OR v.c < b.nu_perc_max OR (b.nu_perc_max = 100 AND v.c <= 100))
    QUALIFY row_number() OVER (PARTITION BY v.c ORDER BY b.nu_perc_min DESC, b.id_nivel_saneamento) = 1
),
banded AS (
    SELECT s.id_municipio, s.id_tempo, b.ds_nivel FROM merged s LEFT JOIN band_of b ON s.nu_perc_esgoto_tratado = b.c
),
pairs AS (
    SELECT ds_nivel AS from_band, lead(ds_nivel) OVER (PARTITION BY id_municipio ORDER BY id_tempo) AS to_band,
           lead(id_tempo) OVER (PARTITION BY id_municipio ORDER BY id_tempo) AS next_day
    FROM banded
)
SELECT from_band, to_band, count(*) AS transitions FROM pairs
WHERE next_day IS NOT NULL AND from_band IS NOT NULL AND to_band IS NOT NULL AND from_band <> to_band
GROUP BY 1, 2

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
SELECT b.ds_nivel, count(*) AS admissions, count(*) FILTER (WHERE a.nu_dias_uti > 0) AS icu_admissions,
       coalesce(sum(a.nu_dias_uti), 0) AS icu_days, count(*) FILTER (WHERE a.nu_dias_uti > 0) / count(*) AS icu_share
FROM at_admission a LEFT JOIN band_of b ON a.s_cov = b.c GROUP BY b.ds_nivel

WITH merged AS (
    SELECT * FROM fato_indicadores_sociais
    QUALIFY row_number() OVER (PARTITION BY id_municipio, id_tempo
                               ORDER BY dt_carga_etl DESC NULLS LAST, id_indicador DESC) = 1
),
s AS (SELECT * FROM merged WHERE nu_perc_esgoto_tratado IS NOT NULL),
agg AS (
    SELECT id_municipio, min(id_tempo) AS first_day, max(id_tempo) AS last_day,
           arg_min(nu_perc_esgoto_tratado, id_tempo) AS first_coverage, arg_max(nu_perc_esgoto_tratado, id_tempo) AS last_coverage
    FROM s GROUP BY id_municipio
)
SELECT id_municipio, first_day, last_day, first_coverage, last_coverage,
       CAST(last_coverage - first_coverage AS DECIMAL(6,2)) AS change,
       CASE WHEN last_day <> first_day THEN CAST(last_coverage - first_coverage AS DOUBLE) / ((last_day - first_day) / 365.25) END AS per_year
FROM agg

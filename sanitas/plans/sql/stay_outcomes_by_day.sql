WITH merged AS (
    SELECT * FROM fato_indicadores_sociais
    QUALIFY row_number() OVER (PARTITION BY id_municipio, id_tempo ORDER BY dt_carga_etl DESC NULLS LAST, id_indicador DESC) = 1
),
a AS (
    SELECT CASE WHEN s.nu_perc_esgoto_tratado < 50 THEN 'low' WHEN s.nu_perc_esgoto_tratado > 90 THEN 'served' ELSE 'mid' END AS cohort,
           i.nu_dias_permanencia AS day,
           CASE WHEN CASE WHEN o.id_desfecho IS NULL THEN i.fl_obito ELSE o.fl_obito END THEN 'death'
                WHEN o.fl_transferencia THEN 'transfer' WHEN o.fl_alta THEN 'discharge' END AS way
    FROM fato_internacoes i ASOF JOIN merged s ON i.id_municipio = s.id_municipio AND i.id_tempo_internacao >= s.id_tempo
    JOIN dim_cid10_categoria c ON i.id_cid10_categoria = c.id_categoria JOIN dim_cid10_grupo g ON c.id_grupo = g.id_grupo
    LEFT JOIN dim_desfecho_internacao o ON i.id_desfecho = o.id_desfecho
    WHERE g.fl_doenca_cronica AND s.nu_perc_esgoto_tratado IS NOT NULL AND i.nu_dias_permanencia >= 0
),
d AS (
    SELECT cohort, day, sum(count(*)) OVER (PARTITION BY cohort ORDER BY day DESC)::BIGINT AS at_risk,
           count(*) FILTER (WHERE way = 'death') AS deaths, count(*) FILTER (WHERE way = 'transfer') AS transfers,
           count(*) FILTER (WHERE way = 'discharge') AS discharges
    FROM a GROUP BY cohort, day
),
s AS (
    SELECT d.*, coalesce((SELECT product(1 - (e.deaths + e.transfers + e.discharges) / e.at_risk) FROM d e
                          WHERE e.cohort = d.cohort AND e.day < d.day), 1) AS share FROM d
)
SELECT cohort, day::INT AS day, at_risk, deaths, transfers, discharges,
       sum(share * deaths / at_risk) OVER w AS p_death, sum(share * transfers / at_risk) OVER w AS p_transfer,
       sum(share * discharges / at_risk) OVER w AS p_discharge
FROM s WINDOW w AS (PARTITION BY cohort ORDER BY day)

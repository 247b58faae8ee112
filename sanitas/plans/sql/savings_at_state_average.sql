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
cells AS (
    SELECT s.*, coalesce(sp.spend, 0) AS spend
    FROM merged s
    LEFT JOIN (SELECT s_id_indicador, sum(vl_total_internacao) AS spend FROM at_admission WHERE s_id_indicador IS NOT NULL GROUP BY 1) sp
      ON s.id_indicador = sp.s_id_indicador
    WHERE s.nu_perc_esgoto_tratado IS NOT NULL AND s.nu_populacao > 0
),
slope AS (SELECT regr_slope(CAST(spend AS DOUBLE) / nu_populacao, CAST(nu_perc_esgoto_tratado AS DOUBLE)) AS b FROM cells),
located AS (
    SELECT c.*, e.sg_uf FROM cells c JOIN dim_municipio m ON c.id_municipio = m.id_municipio JOIN dim_estado e ON m.id_estado = e.id_estado
),
means AS (SELECT sg_uf, id_tempo, avg(CAST(nu_perc_esgoto_tratado AS DOUBLE)) AS state_mean FROM located GROUP BY 1, 2)
SELECT l.sg_uf, count(*) AS cells, sum(l.spend) AS current_cost,
       sum(least(CAST(l.spend AS DOUBLE),
                 greatest(0, -(SELECT b FROM slope)) * greatest(0, mn.state_mean - CAST(l.nu_perc_esgoto_tratado AS DOUBLE)) * l.nu_populacao)) AS estimated_saving
FROM located l JOIN means mn ON l.sg_uf = mn.sg_uf AND l.id_tempo = mn.id_tempo
WHERE l.nu_perc_esgoto_tratado < 50
GROUP BY l.sg_uf

WITH merged AS (
    SELECT * FROM fato_indicadores_sociais
    QUALIFY row_number() OVER (PARTITION BY id_municipio, id_tempo
                               ORDER BY dt_carga_etl DESC NULLS LAST, id_indicador DESC) = 1
),
s AS (
    SELECT e.sg_uf, CAST(year((DATE '2014-12-31' + CAST(m.id_tempo AS INTEGER))) AS INTEGER) AS nu_ano, m.*
    FROM merged m JOIN dim_municipio mu ON m.id_municipio = mu.id_municipio JOIN dim_estado e ON mu.id_estado = e.id_estado
    WHERE month((DATE '2014-12-31' + CAST(m.id_tempo AS INTEGER))) = 1 AND day((DATE '2014-12-31' + CAST(m.id_tempo AS INTEGER))) = 1
)
SELECT sg_uf, nu_ano, count(*) AS municipalities, sum(nu_populacao) AS population,
       sum(CAST(nu_perc_esgoto_tratado AS DOUBLE) * nu_populacao) FILTER (WHERE nu_perc_esgoto_tratado IS NOT NULL AND nu_populacao > 0)
         / sum(CAST(nu_populacao AS DOUBLE)) FILTER (WHERE nu_perc_esgoto_tratado IS NOT NULL AND nu_populacao > 0) AS sewage_pct,
       sum(CAST(nu_perc_agua_tratada AS DOUBLE) * nu_populacao) FILTER (WHERE nu_perc_agua_tratada IS NOT NULL AND nu_populacao > 0)
         / sum(CAST(nu_populacao AS DOUBLE)) FILTER (WHERE nu_perc_agua_tratada IS NOT NULL AND nu_populacao > 0) AS water_pct
FROM s GROUP BY 1, 2

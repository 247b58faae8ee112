SELECT e.id_estado, e.sg_uf, CAST(year(DATE '2014-12-31' + CAST(id_tempo_internacao AS INT)) AS INT) AS nu_ano,
       CAST(sum(vl_total_internacao) AS DECIMAL(22,2)) AS total_cost,
       CAST(coalesce(sum(vl_total_internacao) FILTER (nu_dias_uti > 0), 0) AS DECIMAL(22,2)) AS icu_cost,
       CAST(icu_cost AS DOUBLE) / nullif(CAST(total_cost AS DOUBLE), 0) AS icu_share
FROM fato_internacoes LEFT JOIN (dim_municipio m JOIN dim_estado e ON m.id_estado = e.id_estado) USING (id_municipio)
GROUP BY 1, 2, 3

WITH h AS (
    SELECT e.id_regiao, e.sg_uf, CAST(year((DATE '2014-12-31' + CAST(f.id_tempo_internacao AS INTEGER))) AS INTEGER) AS nu_ano, f.vl_total_internacao, f.fl_obito
    FROM fato_internacoes f JOIN dim_municipio m ON f.id_municipio = m.id_municipio JOIN dim_estado e ON m.id_estado = e.id_estado
)
SELECT 'region_state_year' AS level, id_regiao, sg_uf, nu_ano, count(*) AS admissions, sum(vl_total_internacao) AS total_cost,
       count(*) FILTER (WHERE fl_obito) AS deaths FROM h GROUP BY 2, 3, 4
UNION ALL SELECT 'region_state', id_regiao, sg_uf, NULL, count(*), sum(vl_total_internacao), count(*) FILTER (WHERE fl_obito) FROM h GROUP BY 2, 3
UNION ALL SELECT 'region', id_regiao, NULL, NULL, count(*), sum(vl_total_internacao), count(*) FILTER (WHERE fl_obito) FROM h GROUP BY 2
UNION ALL SELECT 'total', NULL, NULL, NULL, count(*), sum(vl_total_internacao), count(*) FILTER (WHERE fl_obito) FROM h

SELECT m.fl_capital, CAST(year((DATE '2014-12-31' + CAST(f.id_tempo_internacao AS INTEGER))) AS INTEGER) AS nu_ano,
       count(*) AS admissions, sum(f.vl_total_internacao) AS total_cost,
       avg(CAST(f.vl_total_internacao AS DOUBLE)) AS mean_cost, avg(CAST(f.nu_dias_permanencia AS DOUBLE)) AS mean_stay
FROM fato_internacoes f JOIN dim_municipio m ON f.id_municipio = m.id_municipio
GROUP BY 1, 2

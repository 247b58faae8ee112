SELECT CAST(year((DATE '2014-12-31' + CAST(id_tempo_internacao AS INTEGER))) AS INTEGER) AS year,
       CAST(month((DATE '2014-12-31' + CAST(id_tempo_internacao AS INTEGER))) AS INTEGER) AS period,
       count(*) AS admissions, sum(vl_total_internacao) AS total_cost, count(*) FILTER (WHERE fl_obito) AS deaths
FROM fato_internacoes GROUP BY 1, 2

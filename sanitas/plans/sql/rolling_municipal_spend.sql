WITH m AS (
    SELECT id_municipio, year((DATE '2014-12-31' + CAST(id_tempo_internacao AS INTEGER))) * 12 + month((DATE '2014-12-31' + CAST(id_tempo_internacao AS INTEGER))) - 1 AS mi,
           sum(vl_total_internacao) AS month_cost
    FROM fato_internacoes GROUP BY 1, 2
)
SELECT id_municipio, printf('%04d-%02d', mi // 12, mi % 12 + 1) AS month, month_cost,
       sum(month_cost) OVER (PARTITION BY id_municipio ORDER BY mi RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS rolling_12m_cost
FROM m

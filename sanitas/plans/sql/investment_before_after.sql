WITH wy AS (
    SELECT f.id_municipio, year((DATE '2014-12-31' + CAST(f.id_tempo_internacao AS INTEGER))) AS nu_ano, count(*) AS cases
    FROM fato_internacoes f
    JOIN dim_cid10_categoria c ON f.id_cid10_categoria = c.id_categoria
    JOIN dim_cid10_grupo g ON c.id_grupo = g.id_grupo
    WHERE g.fl_veiculacao_hidrica GROUP BY 1, 2
),
inv AS (
    SELECT i.id_municipio, year((DATE '2014-12-31' + CAST(i.id_tempo AS INTEGER))) AS nu_ano, sum(i.vl_investimento) AS investment_total
    FROM dim_investimento_infraestrutura i GROUP BY 1, 2 HAVING sum(i.vl_investimento) > 0
)
SELECT i.id_municipio, CAST(i.nu_ano AS INTEGER) AS nu_ano, i.investment_total,
       CASE WHEN m.nu_populacao > 0 THEN coalesce(b.cases, 0) * 10000.0 / m.nu_populacao END AS rate_before,
       CASE WHEN m.nu_populacao > 0 THEN coalesce(a.cases, 0) * 10000.0 / m.nu_populacao END AS rate_after
FROM inv i JOIN dim_municipio m ON i.id_municipio = m.id_municipio
LEFT JOIN wy b ON b.id_municipio = i.id_municipio AND b.nu_ano = i.nu_ano - 1
LEFT JOIN wy a ON a.id_municipio = i.id_municipio AND a.nu_ano = i.nu_ano + 1

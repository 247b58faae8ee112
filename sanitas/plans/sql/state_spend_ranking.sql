WITH spend AS (
    SELECT f.id_municipio, year((DATE '2014-12-31' + CAST(f.id_tempo_internacao AS INTEGER))) AS nu_ano, sum(f.vl_total_internacao) AS spend
    FROM fato_internacoes f
    JOIN dim_cid10_categoria c ON f.id_cid10_categoria = c.id_categoria
    JOIN dim_cid10_grupo g ON c.id_grupo = g.id_grupo
    WHERE g.fl_veiculacao_hidrica GROUP BY 1, 2
),
kept AS (
    SELECT e.sg_uf, s.nu_ano, s.id_municipio, CAST(s.spend AS DOUBLE) / m.nu_populacao AS spend_per_capita
    FROM spend s JOIN dim_municipio m ON s.id_municipio = m.id_municipio JOIN dim_estado e ON m.id_estado = e.id_estado
    WHERE s.spend > 0 AND m.nu_populacao > 0
)
SELECT sg_uf, CAST(nu_ano AS INTEGER) AS nu_ano, id_municipio, spend_per_capita,
       CAST(rank() OVER (PARTITION BY sg_uf, nu_ano ORDER BY spend_per_capita DESC) AS INTEGER) AS rank_in_state
FROM kept

WITH spend AS (
    SELECT f.id_municipio, sum(f.vl_total_internacao) AS spend
    FROM fato_internacoes f
    JOIN dim_cid10_categoria c ON f.id_cid10_categoria = c.id_categoria
    JOIN dim_cid10_grupo g ON c.id_grupo = g.id_grupo
    JOIN dim_cid10_capitulo ch ON g.id_capitulo = ch.id_capitulo
    WHERE ch.fl_infectocontagioso GROUP BY f.id_municipio
),
inv AS (SELECT id_municipio, sum(vl_investimento) AS investment FROM dim_investimento_infraestrutura GROUP BY id_municipio),
base AS (
    SELECT m.id_municipio, m.ds_municipio,
           CAST(coalesce(s.spend, 0) AS DOUBLE) / CAST(m.nu_populacao AS DOUBLE) AS spend_per_capita,
           CAST(i.investment AS DOUBLE) / CAST(m.nu_populacao AS DOUBLE) AS investment_per_capita
    FROM dim_municipio m LEFT JOIN spend s ON m.id_municipio = s.id_municipio LEFT JOIN inv i ON m.id_municipio = i.id_municipio
    WHERE m.nu_populacao IS NOT NULL AND m.nu_populacao <> 0 AND i.investment IS NOT NULL AND i.investment <> 0
)
SELECT id_municipio, ds_municipio, spend_per_capita, investment_per_capita, spend_per_capita / investment_per_capita AS ratio
FROM base ORDER BY ratio DESC, id_municipio LIMIT 10

WITH h AS (
    SELECT ch.co_capitulo, g.co_grupo, c.co_categoria, f.vl_total_internacao
    FROM fato_internacoes f
    JOIN dim_cid10_categoria c ON f.id_cid10_categoria = c.id_categoria
    JOIN dim_cid10_grupo g ON c.id_grupo = g.id_grupo
    JOIN dim_cid10_capitulo ch ON g.id_capitulo = ch.id_capitulo
)
SELECT 'category' AS level, co_capitulo, co_grupo, co_categoria, count(*) AS admissions, sum(vl_total_internacao) AS total_cost FROM h GROUP BY 2, 3, 4
UNION ALL SELECT 'group', co_capitulo, co_grupo, NULL, count(*), sum(vl_total_internacao) FROM h GROUP BY 2, 3
UNION ALL SELECT 'chapter', co_capitulo, NULL, NULL, count(*), sum(vl_total_internacao) FROM h GROUP BY 2
UNION ALL SELECT 'total', NULL, NULL, NULL, count(*), sum(vl_total_internacao) FROM h

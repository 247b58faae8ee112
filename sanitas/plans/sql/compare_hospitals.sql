WITH a AS (
    SELECT i.*, g.id_capitulo, q.vl_referencia_sus AS price,
           CASE WHEN p.nu_idade_anos BETWEEN 0 AND 12 THEN 1 WHEN p.nu_idade_anos BETWEEN 13 AND 17 THEN 2
                WHEN p.nu_idade_anos BETWEEN 18 AND 59 THEN 3 WHEN p.nu_idade_anos BETWEEN 60 AND 130 THEN 4 END AS band
    FROM fato_internacoes i LEFT JOIN dim_cid10_categoria c ON i.id_cid10_categoria = c.id_categoria
    LEFT JOIN dim_cid10_grupo g ON c.id_grupo = g.id_grupo LEFT JOIN dim_paciente p ON i.id_paciente = p.id_paciente
    LEFT JOIN dim_procedimento q ON i.id_procedimento = q.id_procedimento WHERE i.id_estabelecimento IS NOT NULL
),
r AS (SELECT *, avg(CASE WHEN fl_obito THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY id_capitulo, band) AS rate FROM a)
SELECT r.id_estabelecimento, any_value(e.ds_estabelecimento) AS ds_estabelecimento, count(*) AS admissions,
       count(*) FILTER (WHERE fl_obito) AS deaths, sum(rate) AS expected_deaths,
       CASE WHEN sum(rate) > 0 THEN count(*) FILTER (WHERE fl_obito) / sum(rate) END AS death_ratio,
       count(price) AS priced_admissions, coalesce(sum(vl_total_internacao - price), 0) AS excess_cost
FROM r LEFT JOIN dim_estabelecimento_saude e ON r.id_estabelecimento = e.id_estabelecimento GROUP BY 1

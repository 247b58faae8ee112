WITH new AS (
    SELECT q.id_municipio, q.id_tempo_internacao, q.vl_total_internacao, q.nu_idade_anos BETWEEN 0 AND 12 AS child,
           CASE WHEN o.id_desfecho IS NULL THEN false ELSE o.fl_obito END AS died, 1 AS new
    FROM ({quarantine_admissions}) q LEFT JOIN dim_desfecho_internacao o ON q.id_desfecho = o.id_desfecho WHERE q.accepted
),
old AS (
    SELECT i.id_municipio, i.id_tempo_internacao, i.vl_total_internacao, p.nu_idade_anos BETWEEN 0 AND 12, i.fl_obito, 0
    FROM fato_internacoes i LEFT JOIN dim_paciente p ON i.id_paciente = p.id_paciente
),
lines AS (
    SELECT id_municipio, id_tempo_internacao AS day, vl_total_internacao AS cost, child, died, new, 1 AS adm, NULL AS amount
    FROM (SELECT * FROM new UNION ALL SELECT * FROM old)
    UNION ALL SELECT id_municipio, id_tempo, NULL, NULL, NULL, 0, 0, vl_investimento FROM dim_investimento_infraestrutura
    UNION ALL SELECT id_municipio, id_tempo, NULL, NULL, NULL, 0, 0, vl_investimento FROM ({ingest_investments})
)
SELECT e.sg_uf, year(DATE '2014-12-31' + day::INT)::INT AS nu_ano, sum(adm)::BIGINT AS admissions, sum(new)::BIGINT AS new_admissions,
       coalesce(sum(cost), 0) AS total_cost, count(*) FILTER (WHERE died) AS deaths, count(*) FILTER (WHERE child) AS child_admissions,
       coalesce(sum(amount), 0) AS investment
FROM lines JOIN dim_municipio m USING (id_municipio) JOIN dim_estado e USING (id_estado) GROUP BY 1, 2

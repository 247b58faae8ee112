WITH wy AS (
    SELECT f.id_municipio, year((DATE '2014-12-31' + CAST(f.id_tempo_internacao AS INTEGER))) AS nu_ano, count(*) AS cases
    FROM fato_internacoes f
    JOIN dim_cid10_categoria c ON f.id_cid10_categoria = c.id_categoria
    JOIN dim_cid10_grupo g ON c.id_grupo = g.id_grupo
    WHERE g.fl_veiculacao_hidrica GROUP BY 1, 2
),
grid AS (
    SELECT m.id_municipio, e.sg_uf, m.nu_populacao, y.range AS nu_ano
    FROM dim_municipio m JOIN dim_estado e ON m.id_estado = e.id_estado CROSS JOIN range(2015, 2025) y
    WHERE m.nu_populacao > 0
),
rates AS (
    SELECT g.*, coalesce(w.cases, 0) * 10000.0 / g.nu_populacao AS rate
    FROM grid g LEFT JOIN wy w ON g.id_municipio = w.id_municipio AND g.nu_ano = w.nu_ano
),
st AS (SELECT sg_uf, nu_ano, avg(rate) AS state_mean, stddev_samp(rate) AS state_sd FROM rates GROUP BY 1, 2)
SELECT r.sg_uf, CAST(r.nu_ano AS INTEGER) AS nu_ano, r.id_municipio, r.rate, st.state_mean, st.state_sd
FROM rates r JOIN st ON r.sg_uf = st.sg_uf AND r.nu_ano = st.nu_ano
WHERE r.rate > st.state_mean + 2 * st.state_sd

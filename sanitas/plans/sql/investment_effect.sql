WITH cells AS (
    SELECT m.id_municipio AS i, y.t, m.nu_populacao::DOUBLE AS people
    FROM dim_municipio m, (SELECT unnest(range(min(year(DATE '2014-12-31' + id_tempo_internacao::INT)),
        max(year(DATE '2014-12-31' + id_tempo_internacao::INT)) + 1)) AS t FROM fato_internacoes) y
    WHERE m.nu_populacao > 0
),
p AS (
    SELECT i, t, 10000 * (SELECT count(*) FROM fato_internacoes a JOIN dim_cid10_categoria c ON a.id_cid10_categoria = c.id_categoria
                          JOIN dim_cid10_grupo g ON c.id_grupo = g.id_grupo AND g.fl_veiculacao_hidrica
                          WHERE a.id_municipio = i AND year(DATE '2014-12-31' + a.id_tempo_internacao::INT) = t) / people AS y,
           coalesce((SELECT sum(v.vl_investimento)::DOUBLE FROM dim_investimento_infraestrutura v
                     WHERE v.id_municipio = i AND year(DATE '2014-12-31' + v.id_tempo::INT) < t), 0) / people AS x
    FROM cells
),
w AS (
    SELECT *, x - avg(x) OVER (PARTITION BY i) - avg(x) OVER (PARTITION BY t) + avg(x) OVER () AS u,
           y - avg(y) OVER (PARTITION BY i) - avg(y) OVER (PARTITION BY t) + avg(y) OVER () AS v FROM p
),
b AS (SELECT sum(u * v) / sum(u * u) AS effect, sum(u * u) AS uu FROM w),
s AS (SELECT i, sum(u * (v - effect * u)) AS s FROM w, b GROUP BY i)
SELECT (SELECT count(*) FROM p) AS cells, (SELECT count(*) FROM s) AS municipalities, effect,
       sqrt((SELECT sum(s * s) FROM s)) / uu AS std_error, (SELECT regr_slope(y, x) FROM p) AS plain_effect FROM b

WITH grid AS (
    SELECT m.id_municipio, y.nu_ano, CAST(make_date(y.nu_ano, 1, 1) - DATE '2014-12-31' AS BIGINT) AS day_key
    FROM (SELECT DISTINCT id_municipio FROM dim_municipio) m CROSS JOIN (SELECT range AS nu_ano FROM range(2015, 2025)) y
)
SELECT g.id_municipio, CAST(g.nu_ano AS INTEGER) AS nu_ano FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM fato_indicadores_sociais s WHERE s.id_municipio = g.id_municipio AND s.id_tempo = g.day_key)

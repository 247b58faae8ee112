SELECT (SELECT count(*) FROM fato_internacoes) AS admissions,
       (SELECT count(DISTINCT f.id_municipio) FROM fato_internacoes f WHERE f.id_municipio IN (SELECT id_municipio FROM dim_municipio)) AS municipalities_covered,
       (SELECT count(DISTINCT id_municipio) FROM dim_municipio) AS municipalities_total,
       (SELECT count(DISTINCT f.id_municipio) FROM fato_internacoes f WHERE f.id_municipio IN (SELECT id_municipio FROM dim_municipio))
         / NULLIF((SELECT count(DISTINCT id_municipio) FROM dim_municipio), 0) AS coverage_share

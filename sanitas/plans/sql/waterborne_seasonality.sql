SELECT CAST(month((DATE '2014-12-31' + CAST(f.id_tempo_internacao AS INTEGER))) AS INTEGER) AS nu_mes, count(*) AS admissions,
       count(*) FILTER (WHERE g.fl_veiculacao_hidrica) AS waterborne,
       count(*) FILTER (WHERE g.fl_veiculacao_hidrica) / count(*) AS share
FROM fato_internacoes f
LEFT JOIN dim_cid10_categoria c ON f.id_cid10_categoria = c.id_categoria
LEFT JOIN dim_cid10_grupo g ON c.id_grupo = g.id_grupo
GROUP BY 1

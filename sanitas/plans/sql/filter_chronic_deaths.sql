SELECT f.id_internacao, f.id_municipio, f.id_cid10_categoria, f.vl_total_internacao
FROM fato_internacoes f
JOIN dim_cid10_categoria c ON f.id_cid10_categoria = c.id_categoria
JOIN dim_cid10_grupo g ON c.id_grupo = g.id_grupo
WHERE g.fl_doenca_cronica AND f.fl_obito

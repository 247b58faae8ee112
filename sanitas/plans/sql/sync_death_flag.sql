SELECT f.id_internacao, CASE WHEN d.id_desfecho IS NOT NULL THEN d.fl_obito ELSE f.fl_obito END AS fl_obito
FROM fato_internacoes f LEFT JOIN dim_desfecho_internacao d ON f.id_desfecho = d.id_desfecho

SELECT strftime((DATE '2014-12-31' + CAST(f.id_tempo_internacao AS INTEGER)), '%Y-%m') AS month, c.co_categoria,
       count(*) AS admissions, count(*) FILTER (WHERE f.fl_obito) AS deaths
FROM fato_internacoes f JOIN dim_cid10_categoria c ON f.id_cid10_categoria = c.id_categoria
WHERE c.fl_notificacao_compulsoria GROUP BY 1, 2

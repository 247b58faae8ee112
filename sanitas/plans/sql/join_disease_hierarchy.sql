SELECT f.id_internacao, c.co_categoria, g.co_grupo, ch.co_capitulo,
       g.fl_veiculacao_hidrica, g.fl_doenca_cronica, ch.fl_infectocontagioso
FROM fato_internacoes f
JOIN dim_cid10_categoria c ON f.id_cid10_categoria = c.id_categoria
JOIN dim_cid10_grupo g ON c.id_grupo = g.id_grupo
JOIN dim_cid10_capitulo ch ON g.id_capitulo = ch.id_capitulo

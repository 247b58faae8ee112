SELECT f.id_internacao, c.co_categoria
FROM fato_internacoes f JOIN dim_cid10_categoria c ON f.id_cid10_categoria = c.id_categoria
WHERE upper(trim(c.co_categoria)) BETWEEN 'A00' AND 'B99'

SELECT * FROM fato_internacoes

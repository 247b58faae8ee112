SELECT f.id_internacao, f.id_municipio, m.ds_municipio, m.id_estado
FROM fato_internacoes f JOIN dim_municipio m ON f.id_municipio = m.id_municipio

SELECT m.id_municipio, m.ds_municipio, m.id_estado, e.sg_uf, e.ds_estado, e.id_regiao, m.id_regiao_saude
FROM dim_municipio m JOIN dim_estado e ON m.id_estado = e.id_estado

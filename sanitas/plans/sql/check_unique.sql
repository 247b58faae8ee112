SELECT 'dim_estado' AS table_name, 'unique:co_uf' AS rule, coalesce(CAST(x.id_estado AS VARCHAR), 'NULL') AS row_key
FROM dim_estado x JOIN (SELECT co_uf FROM dim_estado WHERE co_uf IS NOT NULL GROUP BY co_uf HAVING count(*) > 1) d ON x.co_uf = d.co_uf
UNION ALL
SELECT 'dim_estado' AS table_name, 'unique:sg_uf' AS rule, coalesce(CAST(x.id_estado AS VARCHAR), 'NULL') AS row_key
FROM dim_estado x JOIN (SELECT sg_uf FROM dim_estado WHERE sg_uf IS NOT NULL GROUP BY sg_uf HAVING count(*) > 1) d ON x.sg_uf = d.sg_uf
UNION ALL
SELECT 'dim_estado' AS table_name, 'unique:co_ibge_uf' AS rule, coalesce(CAST(x.id_estado AS VARCHAR), 'NULL') AS row_key
FROM dim_estado x JOIN (SELECT co_ibge_uf FROM dim_estado WHERE co_ibge_uf IS NOT NULL GROUP BY co_ibge_uf HAVING count(*) > 1) d ON x.co_ibge_uf = d.co_ibge_uf
UNION ALL
SELECT 'dim_cid10_capitulo' AS table_name, 'unique:co_capitulo' AS rule, coalesce(CAST(x.id_capitulo AS VARCHAR), 'NULL') AS row_key
FROM dim_cid10_capitulo x JOIN (SELECT co_capitulo FROM dim_cid10_capitulo WHERE co_capitulo IS NOT NULL GROUP BY co_capitulo HAVING count(*) > 1) d ON x.co_capitulo = d.co_capitulo
UNION ALL
SELECT 'dim_cid10_grupo' AS table_name, 'unique:co_grupo' AS rule, coalesce(CAST(x.id_grupo AS VARCHAR), 'NULL') AS row_key
FROM dim_cid10_grupo x JOIN (SELECT co_grupo FROM dim_cid10_grupo WHERE co_grupo IS NOT NULL GROUP BY co_grupo HAVING count(*) > 1) d ON x.co_grupo = d.co_grupo
UNION ALL
SELECT 'dim_cid10_categoria' AS table_name, 'unique:co_categoria' AS rule, coalesce(CAST(x.id_categoria AS VARCHAR), 'NULL') AS row_key
FROM dim_cid10_categoria x JOIN (SELECT co_categoria FROM dim_cid10_categoria WHERE co_categoria IS NOT NULL GROUP BY co_categoria HAVING count(*) > 1) d ON x.co_categoria = d.co_categoria
UNION ALL
SELECT 'dim_nivel_saneamento' AS table_name, 'unique:ds_nivel' AS rule, coalesce(CAST(x.id_nivel_saneamento AS VARCHAR), 'NULL') AS row_key
FROM dim_nivel_saneamento x JOIN (SELECT ds_nivel FROM dim_nivel_saneamento WHERE ds_nivel IS NOT NULL GROUP BY ds_nivel HAVING count(*) > 1) d ON x.ds_nivel = d.ds_nivel
UNION ALL
SELECT 'dim_desfecho_internacao' AS table_name, 'unique:co_desfecho' AS rule, coalesce(CAST(x.id_desfecho AS VARCHAR), 'NULL') AS row_key
FROM dim_desfecho_internacao x JOIN (SELECT co_desfecho FROM dim_desfecho_internacao WHERE co_desfecho IS NOT NULL GROUP BY co_desfecho HAVING count(*) > 1) d ON x.co_desfecho = d.co_desfecho
UNION ALL
SELECT 'dim_municipio' AS table_name, 'unique:co_ibge_7' AS rule, coalesce(CAST(x.id_municipio AS VARCHAR), 'NULL') AS row_key
FROM dim_municipio x JOIN (SELECT co_ibge_7 FROM dim_municipio WHERE co_ibge_7 IS NOT NULL GROUP BY co_ibge_7 HAVING count(*) > 1) d ON x.co_ibge_7 = d.co_ibge_7
UNION ALL
SELECT 'dim_municipio' AS table_name, 'unique:co_ibge_6' AS rule, coalesce(CAST(x.id_municipio AS VARCHAR), 'NULL') AS row_key
FROM dim_municipio x JOIN (SELECT co_ibge_6 FROM dim_municipio WHERE co_ibge_6 IS NOT NULL GROUP BY co_ibge_6 HAVING count(*) > 1) d ON x.co_ibge_6 = d.co_ibge_6
UNION ALL
SELECT 'dim_municipio' AS table_name, 'unique:co_mun_res' AS rule, coalesce(CAST(x.id_municipio AS VARCHAR), 'NULL') AS row_key
FROM dim_municipio x JOIN (SELECT co_mun_res FROM dim_municipio WHERE co_mun_res IS NOT NULL GROUP BY co_mun_res HAVING count(*) > 1) d ON x.co_mun_res = d.co_mun_res
UNION ALL
SELECT 'fato_indicadores_sociais' AS table_name, 'unique:id_municipio,id_tempo' AS rule, coalesce(CAST(x.id_indicador AS VARCHAR), 'NULL') AS row_key
FROM fato_indicadores_sociais x JOIN (SELECT id_municipio, id_tempo FROM fato_indicadores_sociais WHERE id_municipio IS NOT NULL AND id_tempo IS NOT NULL GROUP BY id_municipio, id_tempo HAVING count(*) > 1) d ON x.id_municipio = d.id_municipio AND x.id_tempo = d.id_tempo
UNION ALL
SELECT 'dim_investimento_infraestrutura' AS table_name, 'unique:id_municipio,id_tempo,ds_tipo_investimento' AS rule, coalesce(CAST(x.id_investimento AS VARCHAR), 'NULL') AS row_key
FROM dim_investimento_infraestrutura x JOIN (SELECT id_municipio, id_tempo, ds_tipo_investimento FROM dim_investimento_infraestrutura WHERE id_municipio IS NOT NULL AND id_tempo IS NOT NULL AND ds_tipo_investimento IS NOT NULL GROUP BY id_municipio, id_tempo, ds_tipo_investimento HAVING count(*) > 1) d ON x.id_municipio = d.id_municipio AND x.id_tempo = d.id_tempo AND x.ds_tipo_investimento = d.ds_tipo_investimento

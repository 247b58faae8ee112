WITH v AS (
(SELECT 'dim_estado' AS table_name, 'not_null:id_regiao' AS rule, coalesce(CAST(id_estado AS VARCHAR), 'NULL') AS row_key FROM dim_estado WHERE id_regiao IS NULL
UNION ALL
SELECT 'dim_estado' AS table_name, 'not_null:co_uf' AS rule, coalesce(CAST(id_estado AS VARCHAR), 'NULL') AS row_key FROM dim_estado WHERE co_uf IS NULL
UNION ALL
SELECT 'dim_estado' AS table_name, 'not_null:sg_uf' AS rule, coalesce(CAST(id_estado AS VARCHAR), 'NULL') AS row_key FROM dim_estado WHERE sg_uf IS NULL
UNION ALL
SELECT 'dim_estado' AS table_name, 'not_null:ds_estado' AS rule, coalesce(CAST(id_estado AS VARCHAR), 'NULL') AS row_key FROM dim_estado WHERE ds_estado IS NULL
UNION ALL
SELECT 'dim_estado' AS table_name, 'not_null:co_ibge_uf' AS rule, coalesce(CAST(id_estado AS VARCHAR), 'NULL') AS row_key FROM dim_estado WHERE co_ibge_uf IS NULL
UNION ALL
SELECT 'dim_cid10_capitulo' AS table_name, 'not_null:co_capitulo' AS rule, coalesce(CAST(id_capitulo AS VARCHAR), 'NULL') AS row_key FROM dim_cid10_capitulo WHERE co_capitulo IS NULL
UNION ALL
SELECT 'dim_cid10_capitulo' AS table_name, 'not_null:ds_capitulo' AS rule, coalesce(CAST(id_capitulo AS VARCHAR), 'NULL') AS row_key FROM dim_cid10_capitulo WHERE ds_capitulo IS NULL
UNION ALL
SELECT 'dim_cid10_capitulo' AS table_name, 'not_null:co_cid_inicio' AS rule, coalesce(CAST(id_capitulo AS VARCHAR), 'NULL') AS row_key FROM dim_cid10_capitulo WHERE co_cid_inicio IS NULL
UNION ALL
SELECT 'dim_cid10_capitulo' AS table_name, 'not_null:co_cid_fim' AS rule, coalesce(CAST(id_capitulo AS VARCHAR), 'NULL') AS row_key FROM dim_cid10_capitulo WHERE co_cid_fim IS NULL
UNION ALL
SELECT 'dim_cid10_grupo' AS table_name, 'not_null:co_grupo' AS rule, coalesce(CAST(id_grupo AS VARCHAR), 'NULL') AS row_key FROM dim_cid10_grupo WHERE co_grupo IS NULL
UNION ALL
SELECT 'dim_cid10_grupo' AS table_name, 'not_null:ds_grupo' AS rule, coalesce(CAST(id_grupo AS VARCHAR), 'NULL') AS row_key FROM dim_cid10_grupo WHERE ds_grupo IS NULL
UNION ALL
SELECT 'dim_cid10_grupo' AS table_name, 'not_null:co_cid_inicio' AS rule, coalesce(CAST(id_grupo AS VARCHAR), 'NULL') AS row_key FROM dim_cid10_grupo WHERE co_cid_inicio IS NULL
UNION ALL
SELECT 'dim_cid10_grupo' AS table_name, 'not_null:co_cid_fim' AS rule, coalesce(CAST(id_grupo AS VARCHAR), 'NULL') AS row_key FROM dim_cid10_grupo WHERE co_cid_fim IS NULL
UNION ALL
SELECT 'dim_cid10_categoria' AS table_name, 'not_null:co_categoria' AS rule, coalesce(CAST(id_categoria AS VARCHAR), 'NULL') AS row_key FROM dim_cid10_categoria WHERE co_categoria IS NULL
UNION ALL
SELECT 'dim_cid10_categoria' AS table_name, 'not_null:ds_categoria' AS rule, coalesce(CAST(id_categoria AS VARCHAR), 'NULL') AS row_key FROM dim_cid10_categoria WHERE ds_categoria IS NULL
UNION ALL
SELECT 'dim_cid10_categoria' AS table_name, 'not_null:ds_categoria_abreviada' AS rule, coalesce(CAST(id_categoria AS VARCHAR), 'NULL') AS row_key FROM dim_cid10_categoria WHERE ds_categoria_abreviada IS NULL
UNION ALL
SELECT 'dim_nivel_saneamento' AS table_name, 'not_null:ds_nivel' AS rule, coalesce(CAST(id_nivel_saneamento AS VARCHAR), 'NULL') AS row_key FROM dim_nivel_saneamento WHERE ds_nivel IS NULL
UNION ALL
SELECT 'dim_nivel_saneamento' AS table_name, 'not_null:nu_perc_min' AS rule, coalesce(CAST(id_nivel_saneamento AS VARCHAR), 'NULL') AS row_key FROM dim_nivel_saneamento WHERE nu_perc_min IS NULL
UNION ALL
SELECT 'dim_desfecho_internacao' AS table_name, 'not_null:co_desfecho' AS rule, coalesce(CAST(id_desfecho AS VARCHAR), 'NULL') AS row_key FROM dim_desfecho_internacao WHERE co_desfecho IS NULL
UNION ALL
SELECT 'dim_desfecho_internacao' AS table_name, 'not_null:ds_desfecho' AS rule, coalesce(CAST(id_desfecho AS VARCHAR), 'NULL') AS row_key FROM dim_desfecho_internacao WHERE ds_desfecho IS NULL
UNION ALL
SELECT 'dim_paciente' AS table_name, 'not_null:nu_idade_anos' AS rule, coalesce(CAST(id_paciente AS VARCHAR), 'NULL') AS row_key FROM dim_paciente WHERE nu_idade_anos IS NULL
UNION ALL
SELECT 'dim_municipio' AS table_name, 'not_null:id_estado' AS rule, coalesce(CAST(id_municipio AS VARCHAR), 'NULL') AS row_key FROM dim_municipio WHERE id_estado IS NULL
UNION ALL
SELECT 'dim_municipio' AS table_name, 'not_null:co_ibge_7' AS rule, coalesce(CAST(id_municipio AS VARCHAR), 'NULL') AS row_key FROM dim_municipio WHERE co_ibge_7 IS NULL
UNION ALL
SELECT 'dim_municipio' AS table_name, 'not_null:co_ibge_6' AS rule, coalesce(CAST(id_municipio AS VARCHAR), 'NULL') AS row_key FROM dim_municipio WHERE co_ibge_6 IS NULL
UNION ALL
SELECT 'dim_municipio' AS table_name, 'not_null:co_mun_res' AS rule, coalesce(CAST(id_municipio AS VARCHAR), 'NULL') AS row_key FROM dim_municipio WHERE co_mun_res IS NULL
UNION ALL
SELECT 'dim_municipio' AS table_name, 'not_null:ds_municipio' AS rule, coalesce(CAST(id_municipio AS VARCHAR), 'NULL') AS row_key FROM dim_municipio WHERE ds_municipio IS NULL
UNION ALL
SELECT 'fato_indicadores_sociais' AS table_name, 'not_null:id_municipio' AS rule, coalesce(CAST(id_indicador AS VARCHAR), 'NULL') AS row_key FROM fato_indicadores_sociais WHERE id_municipio IS NULL
UNION ALL
SELECT 'fato_indicadores_sociais' AS table_name, 'not_null:id_tempo' AS rule, coalesce(CAST(id_indicador AS VARCHAR), 'NULL') AS row_key FROM fato_indicadores_sociais WHERE id_tempo IS NULL
UNION ALL
SELECT 'dim_investimento_infraestrutura' AS table_name, 'not_null:id_municipio' AS rule, coalesce(CAST(id_investimento AS VARCHAR), 'NULL') AS row_key FROM dim_investimento_infraestrutura WHERE id_municipio IS NULL
UNION ALL
SELECT 'dim_investimento_infraestrutura' AS table_name, 'not_null:id_tempo' AS rule, coalesce(CAST(id_investimento AS VARCHAR), 'NULL') AS row_key FROM dim_investimento_infraestrutura WHERE id_tempo IS NULL
UNION ALL
SELECT 'dim_investimento_infraestrutura' AS table_name, 'not_null:ds_tipo_investimento' AS rule, coalesce(CAST(id_investimento AS VARCHAR), 'NULL') AS row_key FROM dim_investimento_infraestrutura WHERE ds_tipo_investimento IS NULL
UNION ALL
SELECT 'dim_investimento_infraestrutura' AS table_name, 'not_null:vl_investimento' AS rule, coalesce(CAST(id_investimento AS VARCHAR), 'NULL') AS row_key FROM dim_investimento_infraestrutura WHERE vl_investimento IS NULL
UNION ALL
SELECT 'fato_internacoes' AS table_name, 'not_null:id_municipio' AS rule, coalesce(CAST(id_internacao AS VARCHAR), 'NULL') AS row_key FROM fato_internacoes WHERE id_municipio IS NULL
UNION ALL
SELECT 'fato_internacoes' AS table_name, 'not_null:id_tempo_internacao' AS rule, coalesce(CAST(id_internacao AS VARCHAR), 'NULL') AS row_key FROM fato_internacoes WHERE id_tempo_internacao IS NULL
UNION ALL
SELECT 'fato_internacoes' AS table_name, 'not_null:vl_total_internacao' AS rule, coalesce(CAST(id_internacao AS VARCHAR), 'NULL') AS row_key FROM fato_internacoes WHERE vl_total_internacao IS NULL
UNION ALL
SELECT 'fato_internacoes' AS table_name, 'not_null:nu_dias_permanencia' AS rule, coalesce(CAST(id_internacao AS VARCHAR), 'NULL') AS row_key FROM fato_internacoes WHERE nu_dias_permanencia IS NULL)
UNION ALL
(SELECT 'dim_estado' AS table_name, 'primary_key:id_estado' AS rule, coalesce(CAST(id_estado AS VARCHAR), 'NULL') AS row_key FROM dim_estado WHERE id_estado IS NULL
UNION ALL
SELECT 'dim_estado', 'primary_key:id_estado', CAST(id_estado AS VARCHAR) FROM dim_estado WHERE id_estado IN (SELECT id_estado FROM dim_estado GROUP BY id_estado HAVING count(*) > 1)
UNION ALL
SELECT 'dim_cid10_capitulo' AS table_name, 'primary_key:id_capitulo' AS rule, coalesce(CAST(id_capitulo AS VARCHAR), 'NULL') AS row_key FROM dim_cid10_capitulo WHERE id_capitulo IS NULL
UNION ALL
SELECT 'dim_cid10_capitulo', 'primary_key:id_capitulo', CAST(id_capitulo AS VARCHAR) FROM dim_cid10_capitulo WHERE id_capitulo IN (SELECT id_capitulo FROM dim_cid10_capitulo GROUP BY id_capitulo HAVING count(*) > 1)
UNION ALL
SELECT 'dim_cid10_grupo' AS table_name, 'primary_key:id_grupo' AS rule, coalesce(CAST(id_grupo AS VARCHAR), 'NULL') AS row_key FROM dim_cid10_grupo WHERE id_grupo IS NULL
UNION ALL
SELECT 'dim_cid10_grupo', 'primary_key:id_grupo', CAST(id_grupo AS VARCHAR) FROM dim_cid10_grupo WHERE id_grupo IN (SELECT id_grupo FROM dim_cid10_grupo GROUP BY id_grupo HAVING count(*) > 1)
UNION ALL
SELECT 'dim_cid10_categoria' AS table_name, 'primary_key:id_categoria' AS rule, coalesce(CAST(id_categoria AS VARCHAR), 'NULL') AS row_key FROM dim_cid10_categoria WHERE id_categoria IS NULL
UNION ALL
SELECT 'dim_cid10_categoria', 'primary_key:id_categoria', CAST(id_categoria AS VARCHAR) FROM dim_cid10_categoria WHERE id_categoria IN (SELECT id_categoria FROM dim_cid10_categoria GROUP BY id_categoria HAVING count(*) > 1)
UNION ALL
SELECT 'dim_nivel_saneamento' AS table_name, 'primary_key:id_nivel_saneamento' AS rule, coalesce(CAST(id_nivel_saneamento AS VARCHAR), 'NULL') AS row_key FROM dim_nivel_saneamento WHERE id_nivel_saneamento IS NULL
UNION ALL
SELECT 'dim_nivel_saneamento', 'primary_key:id_nivel_saneamento', CAST(id_nivel_saneamento AS VARCHAR) FROM dim_nivel_saneamento WHERE id_nivel_saneamento IN (SELECT id_nivel_saneamento FROM dim_nivel_saneamento GROUP BY id_nivel_saneamento HAVING count(*) > 1)
UNION ALL
SELECT 'dim_desfecho_internacao' AS table_name, 'primary_key:id_desfecho' AS rule, coalesce(CAST(id_desfecho AS VARCHAR), 'NULL') AS row_key FROM dim_desfecho_internacao WHERE id_desfecho IS NULL
UNION ALL
SELECT 'dim_desfecho_internacao', 'primary_key:id_desfecho', CAST(id_desfecho AS VARCHAR) FROM dim_desfecho_internacao WHERE id_desfecho IN (SELECT id_desfecho FROM dim_desfecho_internacao GROUP BY id_desfecho HAVING count(*) > 1)
UNION ALL
SELECT 'dim_paciente' AS table_name, 'primary_key:id_paciente' AS rule, coalesce(CAST(id_paciente AS VARCHAR), 'NULL') AS row_key FROM dim_paciente WHERE id_paciente IS NULL
UNION ALL
SELECT 'dim_paciente', 'primary_key:id_paciente', CAST(id_paciente AS VARCHAR) FROM dim_paciente WHERE id_paciente IN (SELECT id_paciente FROM dim_paciente GROUP BY id_paciente HAVING count(*) > 1)
UNION ALL
SELECT 'dim_municipio' AS table_name, 'primary_key:id_municipio' AS rule, coalesce(CAST(id_municipio AS VARCHAR), 'NULL') AS row_key FROM dim_municipio WHERE id_municipio IS NULL
UNION ALL
SELECT 'dim_municipio', 'primary_key:id_municipio', CAST(id_municipio AS VARCHAR) FROM dim_municipio WHERE id_municipio IN (SELECT id_municipio FROM dim_municipio GROUP BY id_municipio HAVING count(*) > 1)
UNION ALL
SELECT 'fato_indicadores_sociais' AS table_name, 'primary_key:id_indicador' AS rule, coalesce(CAST(id_indicador AS VARCHAR), 'NULL') AS row_key FROM fato_indicadores_sociais WHERE id_indicador IS NULL
UNION ALL
SELECT 'fato_indicadores_sociais', 'primary_key:id_indicador', CAST(id_indicador AS VARCHAR) FROM fato_indicadores_sociais WHERE id_indicador IN (SELECT id_indicador FROM fato_indicadores_sociais GROUP BY id_indicador HAVING count(*) > 1)
UNION ALL
SELECT 'dim_investimento_infraestrutura' AS table_name, 'primary_key:id_investimento' AS rule, coalesce(CAST(id_investimento AS VARCHAR), 'NULL') AS row_key FROM dim_investimento_infraestrutura WHERE id_investimento IS NULL
UNION ALL
SELECT 'dim_investimento_infraestrutura', 'primary_key:id_investimento', CAST(id_investimento AS VARCHAR) FROM dim_investimento_infraestrutura WHERE id_investimento IN (SELECT id_investimento FROM dim_investimento_infraestrutura GROUP BY id_investimento HAVING count(*) > 1)
UNION ALL
SELECT 'fato_internacoes' AS table_name, 'primary_key:id_internacao' AS rule, coalesce(CAST(id_internacao AS VARCHAR), 'NULL') AS row_key FROM fato_internacoes WHERE id_internacao IS NULL
UNION ALL
SELECT 'fato_internacoes', 'primary_key:id_internacao', CAST(id_internacao AS VARCHAR) FROM fato_internacoes WHERE id_internacao IN (SELECT id_internacao FROM fato_internacoes GROUP BY id_internacao HAVING count(*) > 1))
UNION ALL
(SELECT 'dim_estado' AS table_name, 'unique:co_uf' AS rule, coalesce(CAST(x.id_estado AS VARCHAR), 'NULL') AS row_key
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
FROM dim_investimento_infraestrutura x JOIN (SELECT id_municipio, id_tempo, ds_tipo_investimento FROM dim_investimento_infraestrutura WHERE id_municipio IS NOT NULL AND id_tempo IS NOT NULL AND ds_tipo_investimento IS NOT NULL GROUP BY id_municipio, id_tempo, ds_tipo_investimento HAVING count(*) > 1) d ON x.id_municipio = d.id_municipio AND x.id_tempo = d.id_tempo AND x.ds_tipo_investimento = d.ds_tipo_investimento)
UNION ALL
(SELECT 'dim_municipio' AS table_name, 'foreign_key:id_estado' AS rule, coalesce(CAST(id_municipio AS VARCHAR), 'NULL') AS row_key FROM dim_municipio WHERE id_estado IS NOT NULL AND id_estado NOT IN (SELECT id_estado FROM dim_estado WHERE id_estado IS NOT NULL)
UNION ALL
SELECT 'dim_cid10_grupo' AS table_name, 'foreign_key:id_capitulo' AS rule, coalesce(CAST(id_grupo AS VARCHAR), 'NULL') AS row_key FROM dim_cid10_grupo WHERE id_capitulo IS NOT NULL AND id_capitulo NOT IN (SELECT id_capitulo FROM dim_cid10_capitulo WHERE id_capitulo IS NOT NULL)
UNION ALL
SELECT 'dim_cid10_categoria' AS table_name, 'foreign_key:id_grupo' AS rule, coalesce(CAST(id_categoria AS VARCHAR), 'NULL') AS row_key FROM dim_cid10_categoria WHERE id_grupo IS NOT NULL AND id_grupo NOT IN (SELECT id_grupo FROM dim_cid10_grupo WHERE id_grupo IS NOT NULL)
UNION ALL
SELECT 'fato_indicadores_sociais' AS table_name, 'foreign_key:id_municipio' AS rule, coalesce(CAST(id_indicador AS VARCHAR), 'NULL') AS row_key FROM fato_indicadores_sociais WHERE id_municipio IS NOT NULL AND id_municipio NOT IN (SELECT id_municipio FROM dim_municipio WHERE id_municipio IS NOT NULL)
UNION ALL
SELECT 'dim_investimento_infraestrutura' AS table_name, 'foreign_key:id_municipio' AS rule, coalesce(CAST(id_investimento AS VARCHAR), 'NULL') AS row_key FROM dim_investimento_infraestrutura WHERE id_municipio IS NOT NULL AND id_municipio NOT IN (SELECT id_municipio FROM dim_municipio WHERE id_municipio IS NOT NULL)
UNION ALL
SELECT 'fato_internacoes' AS table_name, 'foreign_key:id_municipio' AS rule, coalesce(CAST(id_internacao AS VARCHAR), 'NULL') AS row_key FROM fato_internacoes WHERE id_municipio IS NOT NULL AND id_municipio NOT IN (SELECT id_municipio FROM dim_municipio WHERE id_municipio IS NOT NULL)
UNION ALL
SELECT 'fato_indicadores_sociais' AS table_name, 'foreign_key:id_nivel_saneamento' AS rule, coalesce(CAST(id_indicador AS VARCHAR), 'NULL') AS row_key FROM fato_indicadores_sociais WHERE id_nivel_saneamento IS NOT NULL AND id_nivel_saneamento NOT IN (SELECT id_nivel_saneamento FROM dim_nivel_saneamento WHERE id_nivel_saneamento IS NOT NULL)
UNION ALL
SELECT 'fato_internacoes' AS table_name, 'foreign_key:id_cid10_categoria' AS rule, coalesce(CAST(id_internacao AS VARCHAR), 'NULL') AS row_key FROM fato_internacoes WHERE id_cid10_categoria IS NOT NULL AND id_cid10_categoria NOT IN (SELECT id_categoria FROM dim_cid10_categoria WHERE id_categoria IS NOT NULL)
UNION ALL
SELECT 'fato_internacoes' AS table_name, 'foreign_key:id_paciente' AS rule, coalesce(CAST(id_internacao AS VARCHAR), 'NULL') AS row_key FROM fato_internacoes WHERE id_paciente IS NOT NULL AND id_paciente NOT IN (SELECT id_paciente FROM dim_paciente WHERE id_paciente IS NOT NULL)
UNION ALL
SELECT 'fato_internacoes' AS table_name, 'foreign_key:id_desfecho' AS rule, coalesce(CAST(id_internacao AS VARCHAR), 'NULL') AS row_key FROM fato_internacoes WHERE id_desfecho IS NOT NULL AND id_desfecho NOT IN (SELECT id_desfecho FROM dim_desfecho_internacao WHERE id_desfecho IS NOT NULL)
UNION ALL
SELECT 'fato_indicadores_sociais' AS table_name, 'foreign_key:id_tempo' AS rule, coalesce(CAST(id_indicador AS VARCHAR), 'NULL') AS row_key FROM fato_indicadores_sociais WHERE id_tempo IS NOT NULL AND id_tempo NOT BETWEEN 1 AND 4018
UNION ALL
SELECT 'dim_investimento_infraestrutura' AS table_name, 'foreign_key:id_tempo' AS rule, coalesce(CAST(id_investimento AS VARCHAR), 'NULL') AS row_key FROM dim_investimento_infraestrutura WHERE id_tempo IS NOT NULL AND id_tempo NOT BETWEEN 1 AND 4018
UNION ALL
SELECT 'fato_internacoes' AS table_name, 'foreign_key:id_tempo_internacao' AS rule, coalesce(CAST(id_internacao AS VARCHAR), 'NULL') AS row_key FROM fato_internacoes WHERE id_tempo_internacao IS NOT NULL AND id_tempo_internacao NOT BETWEEN 1 AND 4018
UNION ALL
SELECT 'fato_internacoes' AS table_name, 'foreign_key:id_tempo_alta' AS rule, coalesce(CAST(id_internacao AS VARCHAR), 'NULL') AS row_key FROM fato_internacoes WHERE id_tempo_alta IS NOT NULL AND id_tempo_alta NOT BETWEEN 1 AND 4018)
UNION ALL
(SELECT 'dim_municipio' AS table_name, 'range:nu_populacao' AS rule, coalesce(CAST(id_municipio AS VARCHAR), 'NULL') AS row_key FROM dim_municipio WHERE NOT (nu_populacao > 0)
UNION ALL
SELECT 'dim_municipio' AS table_name, 'range:nu_area_km2' AS rule, coalesce(CAST(id_municipio AS VARCHAR), 'NULL') AS row_key FROM dim_municipio WHERE NOT (nu_area_km2 > 0)
UNION ALL
SELECT 'dim_nivel_saneamento' AS table_name, 'range:nu_perc_min' AS rule, coalesce(CAST(id_nivel_saneamento AS VARCHAR), 'NULL') AS row_key FROM dim_nivel_saneamento WHERE NOT (nu_perc_min >= 0)
UNION ALL
SELECT 'dim_nivel_saneamento' AS table_name, 'range:nu_perc_max' AS rule, coalesce(CAST(id_nivel_saneamento AS VARCHAR), 'NULL') AS row_key FROM dim_nivel_saneamento WHERE NOT (nu_perc_max <= 100)
UNION ALL
SELECT 'dim_paciente' AS table_name, 'range:nu_idade_anos' AS rule, coalesce(CAST(id_paciente AS VARCHAR), 'NULL') AS row_key FROM dim_paciente WHERE NOT (nu_idade_anos >= 0)
UNION ALL
SELECT 'fato_indicadores_sociais' AS table_name, 'range:nu_perc_esgoto_tratado' AS rule, coalesce(CAST(id_indicador AS VARCHAR), 'NULL') AS row_key FROM fato_indicadores_sociais WHERE NOT (nu_perc_esgoto_tratado BETWEEN 0 AND 100)
UNION ALL
SELECT 'fato_indicadores_sociais' AS table_name, 'range:nu_perc_agua_tratada' AS rule, coalesce(CAST(id_indicador AS VARCHAR), 'NULL') AS row_key FROM fato_indicadores_sociais WHERE NOT (nu_perc_agua_tratada BETWEEN 0 AND 100)
UNION ALL
SELECT 'fato_indicadores_sociais' AS table_name, 'range:nu_idhm' AS rule, coalesce(CAST(id_indicador AS VARCHAR), 'NULL') AS row_key FROM fato_indicadores_sociais WHERE NOT (nu_idhm BETWEEN 0 AND 1)
UNION ALL
SELECT 'fato_indicadores_sociais' AS table_name, 'range:nu_populacao' AS rule, coalesce(CAST(id_indicador AS VARCHAR), 'NULL') AS row_key FROM fato_indicadores_sociais WHERE NOT (nu_populacao > 0)
UNION ALL
SELECT 'fato_indicadores_sociais' AS table_name, 'range:ds_ano_referencia' AS rule, coalesce(CAST(id_indicador AS VARCHAR), 'NULL') AS row_key FROM fato_indicadores_sociais WHERE NOT (ds_ano_referencia BETWEEN 2000 AND 2030)
UNION ALL
SELECT 'fato_internacoes' AS table_name, 'range:vl_total_internacao' AS rule, coalesce(CAST(id_internacao AS VARCHAR), 'NULL') AS row_key FROM fato_internacoes WHERE NOT (vl_total_internacao >= 0)
UNION ALL
SELECT 'fato_internacoes' AS table_name, 'range:nu_dias_permanencia' AS rule, coalesce(CAST(id_internacao AS VARCHAR), 'NULL') AS row_key FROM fato_internacoes WHERE NOT (nu_dias_permanencia >= 0)
UNION ALL
SELECT 'fato_internacoes' AS table_name, 'range:nu_dias_uti' AS rule, coalesce(CAST(id_internacao AS VARCHAR), 'NULL') AS row_key FROM fato_internacoes WHERE NOT (nu_dias_uti >= 0)
UNION ALL
SELECT 'dim_investimento_infraestrutura' AS table_name, 'range:vl_investimento' AS rule, coalesce(CAST(id_investimento AS VARCHAR), 'NULL') AS row_key FROM dim_investimento_infraestrutura WHERE NOT (vl_investimento >= 0))
UNION ALL
(SELECT 'dim_estado' AS table_name, 'type:ds_estado' AS rule, coalesce(CAST(id_estado AS VARCHAR), 'NULL') AS row_key FROM dim_estado WHERE length(ds_estado) > 50
UNION ALL
SELECT 'dim_cid10_capitulo' AS table_name, 'type:ds_capitulo' AS rule, coalesce(CAST(id_capitulo AS VARCHAR), 'NULL') AS row_key FROM dim_cid10_capitulo WHERE length(ds_capitulo) > 200
UNION ALL
SELECT 'dim_cid10_grupo' AS table_name, 'type:ds_grupo' AS rule, coalesce(CAST(id_grupo AS VARCHAR), 'NULL') AS row_key FROM dim_cid10_grupo WHERE length(ds_grupo) > 300
UNION ALL
SELECT 'dim_cid10_grupo' AS table_name, 'type:co_grupo' AS rule, coalesce(CAST(id_grupo AS VARCHAR), 'NULL') AS row_key FROM dim_cid10_grupo WHERE length(co_grupo) > 8
UNION ALL
SELECT 'dim_cid10_categoria' AS table_name, 'type:ds_categoria' AS rule, coalesce(CAST(id_categoria AS VARCHAR), 'NULL') AS row_key FROM dim_cid10_categoria WHERE length(ds_categoria) > 400
UNION ALL
SELECT 'dim_cid10_categoria' AS table_name, 'type:ds_categoria_abreviada' AS rule, coalesce(CAST(id_categoria AS VARCHAR), 'NULL') AS row_key FROM dim_cid10_categoria WHERE length(ds_categoria_abreviada) > 100
UNION ALL
SELECT 'dim_nivel_saneamento' AS table_name, 'type:ds_nivel' AS rule, coalesce(CAST(id_nivel_saneamento AS VARCHAR), 'NULL') AS row_key FROM dim_nivel_saneamento WHERE length(ds_nivel) > 30
UNION ALL
SELECT 'dim_desfecho_internacao' AS table_name, 'type:ds_desfecho' AS rule, coalesce(CAST(id_desfecho AS VARCHAR), 'NULL') AS row_key FROM dim_desfecho_internacao WHERE length(ds_desfecho) > 60
UNION ALL
SELECT 'dim_paciente' AS table_name, 'type:ds_raca_cor' AS rule, coalesce(CAST(id_paciente AS VARCHAR), 'NULL') AS row_key FROM dim_paciente WHERE length(ds_raca_cor) > 30
UNION ALL
SELECT 'dim_paciente' AS table_name, 'type:ds_escolaridade' AS rule, coalesce(CAST(id_paciente AS VARCHAR), 'NULL') AS row_key FROM dim_paciente WHERE length(ds_escolaridade) > 50
UNION ALL
SELECT 'dim_municipio' AS table_name, 'type:ds_municipio' AS rule, coalesce(CAST(id_municipio AS VARCHAR), 'NULL') AS row_key FROM dim_municipio WHERE length(ds_municipio) > 100
UNION ALL
SELECT 'dim_investimento_infraestrutura' AS table_name, 'type:ds_tipo_investimento' AS rule, coalesce(CAST(id_investimento AS VARCHAR), 'NULL') AS row_key FROM dim_investimento_infraestrutura WHERE length(ds_tipo_investimento) > 80
UNION ALL
SELECT 'fato_internacoes' AS table_name, 'type:co_aih' AS rule, coalesce(CAST(id_internacao AS VARCHAR), 'NULL') AS row_key FROM fato_internacoes WHERE length(co_aih) > 13
UNION ALL
SELECT 'dim_estado' AS table_name, 'type:sg_uf' AS rule, coalesce(CAST(id_estado AS VARCHAR), 'NULL') AS row_key FROM dim_estado WHERE length(sg_uf) > 2
UNION ALL
SELECT 'dim_estado' AS table_name, 'type:co_ibge_uf' AS rule, coalesce(CAST(id_estado AS VARCHAR), 'NULL') AS row_key FROM dim_estado WHERE length(co_ibge_uf) > 2
UNION ALL
SELECT 'dim_cid10_capitulo' AS table_name, 'type:co_capitulo' AS rule, coalesce(CAST(id_capitulo AS VARCHAR), 'NULL') AS row_key FROM dim_cid10_capitulo WHERE length(co_capitulo) > 4
UNION ALL
SELECT 'dim_cid10_categoria' AS table_name, 'type:co_categoria' AS rule, coalesce(CAST(id_categoria AS VARCHAR), 'NULL') AS row_key FROM dim_cid10_categoria WHERE length(co_categoria) > 3
UNION ALL
SELECT 'dim_cid10_capitulo' AS table_name, 'type:co_cid_inicio' AS rule, coalesce(CAST(id_capitulo AS VARCHAR), 'NULL') AS row_key FROM dim_cid10_capitulo WHERE length(co_cid_inicio) > 3
UNION ALL
SELECT 'dim_cid10_capitulo' AS table_name, 'type:co_cid_fim' AS rule, coalesce(CAST(id_capitulo AS VARCHAR), 'NULL') AS row_key FROM dim_cid10_capitulo WHERE length(co_cid_fim) > 3
UNION ALL
SELECT 'dim_cid10_grupo' AS table_name, 'type:co_cid_inicio' AS rule, coalesce(CAST(id_grupo AS VARCHAR), 'NULL') AS row_key FROM dim_cid10_grupo WHERE length(co_cid_inicio) > 3
UNION ALL
SELECT 'dim_cid10_grupo' AS table_name, 'type:co_cid_fim' AS rule, coalesce(CAST(id_grupo AS VARCHAR), 'NULL') AS row_key FROM dim_cid10_grupo WHERE length(co_cid_fim) > 3
UNION ALL
SELECT 'dim_paciente' AS table_name, 'type:ds_sexo' AS rule, coalesce(CAST(id_paciente AS VARCHAR), 'NULL') AS row_key FROM dim_paciente WHERE length(ds_sexo) > 1
UNION ALL
SELECT 'dim_nivel_saneamento' AS table_name, 'type:co_cor_hex' AS rule, coalesce(CAST(id_nivel_saneamento AS VARCHAR), 'NULL') AS row_key FROM dim_nivel_saneamento WHERE length(co_cor_hex) > 7
UNION ALL
SELECT 'fato_internacoes' AS table_name, 'type:ds_competencia' AS rule, coalesce(CAST(id_internacao AS VARCHAR), 'NULL') AS row_key FROM fato_internacoes WHERE ds_competencia IS NOT NULL AND NOT regexp_full_match(ds_competencia, '[0-9]{4}(0[1-9]|1[0-2])')
UNION ALL
SELECT 'dim_municipio' AS table_name, 'type:nu_densidade_demo' AS rule, coalesce(CAST(id_municipio AS VARCHAR), 'NULL') AS row_key FROM dim_municipio WHERE nu_populacao >= 100000000 AND nu_area_km2 IS NOT NULL)
UNION ALL
(SELECT 'dim_paciente' AS table_name, 'domain:ds_sexo' AS rule, CAST(id_paciente AS VARCHAR) AS row_key
FROM dim_paciente WHERE ds_sexo NOT IN ('M', 'F', 'I'))
UNION ALL
(SELECT 'dim_desfecho_internacao' AS table_name, 'exclusive_flags' AS rule, CAST(id_desfecho AS VARCHAR) AS row_key
FROM dim_desfecho_internacao
WHERE CAST(fl_obito AS INTEGER) + CAST(fl_alta AS INTEGER) + CAST(fl_transferencia AS INTEGER) > 1)
),
sizes AS (
SELECT 'dim_estado' AS table_name, count(*) AS rows_in_table FROM dim_estado
UNION ALL
SELECT 'dim_cid10_capitulo' AS table_name, count(*) AS rows_in_table FROM dim_cid10_capitulo
UNION ALL
SELECT 'dim_cid10_grupo' AS table_name, count(*) AS rows_in_table FROM dim_cid10_grupo
UNION ALL
SELECT 'dim_cid10_categoria' AS table_name, count(*) AS rows_in_table FROM dim_cid10_categoria
UNION ALL
SELECT 'dim_nivel_saneamento' AS table_name, count(*) AS rows_in_table FROM dim_nivel_saneamento
UNION ALL
SELECT 'dim_desfecho_internacao' AS table_name, count(*) AS rows_in_table FROM dim_desfecho_internacao
UNION ALL
SELECT 'dim_paciente' AS table_name, count(*) AS rows_in_table FROM dim_paciente
UNION ALL
SELECT 'dim_municipio' AS table_name, count(*) AS rows_in_table FROM dim_municipio
UNION ALL
SELECT 'fato_indicadores_sociais' AS table_name, count(*) AS rows_in_table FROM fato_indicadores_sociais
UNION ALL
SELECT 'dim_investimento_infraestrutura' AS table_name, count(*) AS rows_in_table FROM dim_investimento_infraestrutura
UNION ALL
SELECT 'fato_internacoes' AS table_name, count(*) AS rows_in_table FROM fato_internacoes
)
SELECT v.table_name, v.rule, count(*) AS violations, s.rows_in_table, count(*) / s.rows_in_table AS share
FROM v JOIN sizes s ON v.table_name = s.table_name GROUP BY v.table_name, v.rule, s.rows_in_table

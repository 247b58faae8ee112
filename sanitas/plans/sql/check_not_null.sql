SELECT 'dim_estado' AS table_name, 'not_null:id_regiao' AS rule, coalesce(CAST(id_estado AS VARCHAR), 'NULL') AS row_key FROM dim_estado WHERE id_regiao IS NULL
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
SELECT 'fato_internacoes' AS table_name, 'not_null:nu_dias_permanencia' AS rule, coalesce(CAST(id_internacao AS VARCHAR), 'NULL') AS row_key FROM fato_internacoes WHERE nu_dias_permanencia IS NULL

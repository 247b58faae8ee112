SELECT 'dim_municipio' AS table_name, 'foreign_key:id_estado' AS rule, coalesce(CAST(id_municipio AS VARCHAR), 'NULL') AS row_key FROM dim_municipio WHERE id_estado IS NOT NULL AND id_estado NOT IN (SELECT id_estado FROM dim_estado WHERE id_estado IS NOT NULL)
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
SELECT 'fato_internacoes' AS table_name, 'foreign_key:id_tempo_alta' AS rule, coalesce(CAST(id_internacao AS VARCHAR), 'NULL') AS row_key FROM fato_internacoes WHERE id_tempo_alta IS NOT NULL AND id_tempo_alta NOT BETWEEN 1 AND 4018

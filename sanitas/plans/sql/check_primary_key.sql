SELECT 'dim_estado' AS table_name, 'primary_key:id_estado' AS rule, coalesce(CAST(id_estado AS VARCHAR), 'NULL') AS row_key FROM dim_estado WHERE id_estado IS NULL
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
SELECT 'fato_internacoes', 'primary_key:id_internacao', CAST(id_internacao AS VARCHAR) FROM fato_internacoes WHERE id_internacao IN (SELECT id_internacao FROM fato_internacoes GROUP BY id_internacao HAVING count(*) > 1)

SELECT 'dim_municipio' AS table_name, 'range:nu_populacao' AS rule, coalesce(CAST(id_municipio AS VARCHAR), 'NULL') AS row_key FROM dim_municipio WHERE NOT (nu_populacao > 0)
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
SELECT 'dim_investimento_infraestrutura' AS table_name, 'range:vl_investimento' AS rule, coalesce(CAST(id_investimento AS VARCHAR), 'NULL') AS row_key FROM dim_investimento_infraestrutura WHERE NOT (vl_investimento >= 0)

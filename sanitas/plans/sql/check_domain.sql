SELECT 'dim_paciente' AS table_name, 'domain:ds_sexo' AS rule, CAST(id_paciente AS VARCHAR) AS row_key
FROM dim_paciente WHERE ds_sexo NOT IN ('M', 'F', 'I')

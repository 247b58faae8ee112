SELECT 'dim_desfecho_internacao' AS table_name, 'exclusive_flags' AS rule, CAST(id_desfecho AS VARCHAR) AS row_key
FROM dim_desfecho_internacao
WHERE CAST(fl_obito AS INTEGER) + CAST(fl_alta AS INTEGER) + CAST(fl_transferencia AS INTEGER) > 1

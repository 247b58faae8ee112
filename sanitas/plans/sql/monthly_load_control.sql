SELECT strftime(dt_carga_etl, '%Y-%m') AS mes_referencia, count(*) AS registros_processados
FROM fato_internacoes GROUP BY 1

SELECT id_municipio, id_tempo, trim(ds_tipo_investimento) AS ds_tipo_investimento,
       CAST(sum(vl_investimento) AS DECIMAL(15,2)) AS vl_investimento, count(*) AS lines
FROM dim_investimento_infraestrutura
GROUP BY id_municipio, id_tempo, trim(ds_tipo_investimento)

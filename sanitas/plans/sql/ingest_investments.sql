WITH typed AS (
  SELECT trim(municipality_code, e' \t\n\r') AS code, trim(investment_date, e' \t\n\r') AS day, nullif(trim(investment_type, e' \t\n\r'), '') AS kind,
         trim(amount, e' \t\n\r') AS money FROM extrato_investimentos
), places AS (
  SELECT code, min(id_municipio) AS id_municipio FROM (
    SELECT CAST(co_ibge_6 AS VARCHAR) AS code, id_municipio FROM dim_municipio UNION ALL SELECT CAST(co_ibge_7 AS VARCHAR), id_municipio FROM dim_municipio
  ) GROUP BY 1
)
SELECT id_municipio, CAST(try_strptime(day, '%Y%m%d')::DATE - DATE '2014-12-31' AS BIGINT) AS id_tempo, kind AS ds_tipo_investimento,
       CAST(sum(CAST(money AS DECIMAL(15,2))) AS DECIMAL(15,2)) AS vl_investimento, count(*) AS lines
FROM typed JOIN places USING (code)
WHERE regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL AND kind IS NOT NULL AND regexp_full_match(money, '[0-9]+([.][0-9]{1,2})?')
GROUP BY 1, 2, 3

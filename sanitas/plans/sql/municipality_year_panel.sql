WITH facts AS (
  SELECT id_municipio, id_tempo_internacao AS day, vl_total_internacao AS cost, coalesce(fl_obito, false) AS died,
         coalesce(fl_veiculacao_hidrica, false) AS water, coalesce(fl_doenca_cronica, false) AS chronic, 1 AS n, NULL AS money
  FROM fato_internacoes LEFT JOIN dim_cid10_categoria ON id_cid10_categoria = id_categoria LEFT JOIN dim_cid10_grupo USING (id_grupo)
  UNION ALL SELECT id_municipio, id_tempo, NULL, false, false, false, 0, vl_investimento FROM dim_investimento_infraestrutura
  UNION ALL SELECT id_municipio, id_tempo, NULL, false, false, false, 0, NULL FROM fato_indicadores_sociais
), yearly AS (
  SELECT id_municipio, CAST(year(DATE '2014-12-31' + CAST(day AS INT)) AS INT) AS nu_ano, CAST(sum(n) AS BIGINT) AS admissions,
         CAST(coalesce(sum(cost), 0) AS DECIMAL(22,2)) AS total_cost, count(*) FILTER (died) AS deaths,
         count(*) FILTER (water) AS waterborne_admissions, CAST(coalesce(sum(cost) FILTER (water), 0) AS DECIMAL(22,2)) AS waterborne_cost,
         count(*) FILTER (died AND chronic) AS chronic_deaths, CAST(coalesce(sum(money), 0) AS DECIMAL(25,2)) AS investment
  FROM facts GROUP BY 1, 2
), latest AS (
  SELECT *, CAST(year(DATE '2014-12-31' + CAST(id_tempo AS INT)) AS INT) AS nu_ano FROM fato_indicadores_sociais
  QUALIFY row_number() OVER (PARTITION BY id_municipio, nu_ano ORDER BY id_tempo DESC, dt_carga_etl DESC NULLS LAST, id_indicador DESC) = 1
)
SELECT y.id_municipio, y.nu_ano, ds_municipio, sg_uf, admissions, total_cost, deaths, waterborne_admissions, waterborne_cost, chronic_deaths,
       nu_perc_esgoto_tratado, nu_perc_agua_tratada, vl_renda_media_per_capita, nu_idhm, l.nu_populacao, investment
FROM yearly y LEFT JOIN latest l USING (id_municipio, nu_ano) LEFT JOIN dim_municipio m ON m.id_municipio = y.id_municipio LEFT JOIN dim_estado USING (id_estado)

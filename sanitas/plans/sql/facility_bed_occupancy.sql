WITH days AS (
  SELECT id_estabelecimento, unnest(range(id_tempo_internacao, id_tempo_alta)) AS day FROM fato_internacoes
  WHERE id_estabelecimento IS NOT NULL AND id_tempo_alta > id_tempo_internacao
), daily AS (
  SELECT id_estabelecimento, DATE '2014-12-31' + CAST(day AS INT) AS day, count(*) AS beds FROM days GROUP BY ALL
)
SELECT id_estabelecimento, strftime(day, '%Y-%m') AS mes, CAST(sum(beds) AS BIGINT) AS bed_days, max(beds) AS peak_patients, nu_leitos_sus,
       CASE WHEN nu_leitos_sus > 0 THEN count(*) FILTER (beds > nu_leitos_sus) END AS days_over_capacity,
       CASE WHEN nu_leitos_sus > 0 THEN sum(beds) / (CAST(nu_leitos_sus AS DOUBLE) * day(last_day(any_value(day)))) END AS occupancy
FROM daily LEFT JOIN dim_estabelecimento_saude USING (id_estabelecimento) GROUP BY id_estabelecimento, mes, nu_leitos_sus

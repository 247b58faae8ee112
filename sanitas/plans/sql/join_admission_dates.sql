SELECT id_internacao, (DATE '2014-12-31' + CAST(id_tempo_internacao AS INTEGER)) AS dt_internacao,
       CASE WHEN id_tempo_alta BETWEEN 1 AND 4018 THEN (DATE '2014-12-31' + CAST(id_tempo_alta AS INTEGER)) END AS dt_alta,
       CAST(year((DATE '2014-12-31' + CAST(id_tempo_internacao AS INTEGER))) AS SMALLINT) AS nu_ano,
       CAST(month((DATE '2014-12-31' + CAST(id_tempo_internacao AS INTEGER))) AS SMALLINT) AS nu_mes
FROM fato_internacoes
WHERE id_tempo_internacao BETWEEN 1 AND 4018

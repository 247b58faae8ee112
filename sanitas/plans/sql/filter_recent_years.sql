SELECT id_internacao, CAST(year((DATE '2014-12-31' + CAST(id_tempo_internacao AS INTEGER))) AS INTEGER) AS nu_ano
FROM fato_internacoes
WHERE year((DATE '2014-12-31' + CAST(id_tempo_internacao AS INTEGER))) BETWEEN 2020 AND 2024

WITH span AS (
    SELECT greatest(least(min(id_tempo_internacao), min(id_tempo_alta)), 1) AS lo,
           least(greatest(max(id_tempo_internacao), max(id_tempo_alta)), 4018) AS hi
    FROM fato_internacoes
),
days AS (SELECT range AS id_tempo FROM span, range(span.lo, span.hi + 1))
SELECT id_tempo, DATE '2014-12-31' + CAST(id_tempo AS INTEGER) AS dt_referencia,
       CAST(year(DATE '2014-12-31' + CAST(id_tempo AS INTEGER)) AS SMALLINT) AS nu_ano,
       CAST(month(DATE '2014-12-31' + CAST(id_tempo AS INTEGER)) AS SMALLINT) AS nu_mes,
       CAST(quarter(DATE '2014-12-31' + CAST(id_tempo AS INTEGER)) AS SMALLINT) AS nu_trimestre,
       CAST(CASE WHEN month(DATE '2014-12-31' + CAST(id_tempo AS INTEGER)) <= 6 THEN 1 ELSE 2 END AS SMALLINT) AS nu_semestre,
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][month(DATE '2014-12-31' + CAST(id_tempo AS INTEGER))] AS ds_mes,
       (year(DATE '2014-12-31' + CAST(id_tempo AS INTEGER)) % 4 = 0 AND (year(DATE '2014-12-31' + CAST(id_tempo AS INTEGER)) % 100 <> 0 OR year(DATE '2014-12-31' + CAST(id_tempo AS INTEGER)) % 400 = 0)) AS fl_ano_bissexto
FROM days

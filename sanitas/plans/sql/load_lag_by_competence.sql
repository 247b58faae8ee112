WITH v AS (
    SELECT ds_competencia, dt_carga_etl,
           CAST(dt_carga_etl AS DATE) - last_day(make_date(CAST(substr(ds_competencia, 1, 4) AS INTEGER), CAST(substr(ds_competencia, 5, 2) AS INTEGER), 1)) AS lag
    FROM fato_internacoes WHERE regexp_full_match(ds_competencia, '[0-9]{4}(0[1-9]|1[0-2])')
)
SELECT ds_competencia, count(*) AS admissions, count(*) FILTER (WHERE lag > 60) AS late_loads, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM v GROUP BY ds_competencia

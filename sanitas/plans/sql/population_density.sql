SELECT id_municipio,
       TRY_CAST(nu_populacao AS DECIMAL(12,4)) / NULLIF(nu_area_km2, 0) AS nu_densidade_demo
FROM dim_municipio

SELECT id_paciente, nu_idade_anos,
       CASE WHEN nu_idade_anos BETWEEN 0 AND 12 THEN 1 WHEN nu_idade_anos BETWEEN 13 AND 17 THEN 2
            WHEN nu_idade_anos BETWEEN 18 AND 59 THEN 3 WHEN nu_idade_anos BETWEEN 60 AND 130 THEN 4 END AS band_id,
       CASE WHEN nu_idade_anos BETWEEN 0 AND 12 THEN 'child' WHEN nu_idade_anos BETWEEN 13 AND 17 THEN 'adolescent'
            WHEN nu_idade_anos BETWEEN 18 AND 59 THEN 'adult' WHEN nu_idade_anos BETWEEN 60 AND 130 THEN 'elderly' END AS age_group
FROM dim_paciente

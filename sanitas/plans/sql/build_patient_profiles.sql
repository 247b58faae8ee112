WITH t AS (
    SELECT CASE WHEN regexp_full_match(trim(age), '-?[0-9]+') THEN TRY_CAST(trim(age) AS SMALLINT) END AS nu_idade_anos,
           upper(NULLIF(trim(sex), '')) AS ds_sexo, NULLIF(trim(race), '') AS ds_raca_cor,
           NULLIF(trim(schooling), '') AS ds_escolaridade
    FROM extrato_internacoes
)
SELECT nu_idade_anos, ds_sexo, ds_raca_cor, ds_escolaridade,
       CASE WHEN nu_idade_anos BETWEEN 0 AND 12 THEN 1 WHEN nu_idade_anos BETWEEN 13 AND 17 THEN 2
            WHEN nu_idade_anos BETWEEN 18 AND 59 THEN 3 WHEN nu_idade_anos BETWEEN 60 AND 130 THEN 4 END AS id_faixa_etaria,
       count(*) AS lines
FROM t WHERE nu_idade_anos IS NOT NULL
GROUP BY nu_idade_anos, ds_sexo, ds_raca_cor, ds_escolaridade

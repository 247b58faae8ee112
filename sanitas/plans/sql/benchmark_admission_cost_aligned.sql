WITH merged AS (
    SELECT * FROM fato_indicadores_sociais
    QUALIFY row_number() OVER (PARTITION BY id_municipio, id_tempo
                               ORDER BY dt_carga_etl DESC NULLS LAST, id_indicador DESC) = 1
),
at_admission AS (
    SELECT a.*, s.id_indicador AS s_id_indicador, s.id_tempo AS s_id_tempo,
           s.nu_perc_esgoto_tratado AS s_cov, s.id_nivel_saneamento AS s_band
    FROM fato_internacoes a
    ASOF LEFT JOIN merged s ON a.id_municipio = s.id_municipio AND a.id_tempo_internacao >= s.id_tempo
),
totals AS (SELECT CAST(sum(CAST(vl_total_internacao * 100 AS HUGEINT)) AS HUGEINT) AS cents, CAST(count(*) AS HUGEINT) AS n
           FROM at_admission WHERE s_cov > 90),
mean AS (
    SELECT CAST(CAST(CASE WHEN n > 0 THEN sign(cents) * ((2 * abs(cents) + n) // (2 * n)) END AS DECIMAL(38,0)) / 100 AS DECIMAL(12,2)) AS media_ideal
    FROM totals
)
SELECT media_ideal, 'A economia projetada é baseada na média ideal de: ' || CAST(media_ideal AS VARCHAR) AS mensagem FROM mean

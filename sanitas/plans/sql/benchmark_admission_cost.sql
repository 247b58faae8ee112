WITH joined AS (
    SELECT f.vl_total_internacao FROM fato_internacoes f
    JOIN fato_indicadores_sociais s ON f.id_municipio = s.id_municipio
    WHERE s.nu_perc_esgoto_tratado > 90
),
totals AS (SELECT CAST(sum(CAST(vl_total_internacao * 100 AS HUGEINT)) AS HUGEINT) AS cents, CAST(count(*) AS HUGEINT) AS n FROM joined),
mean AS (
    SELECT CAST(CAST(CASE WHEN n > 0 THEN sign(cents) * ((2 * abs(cents) + n) // (2 * n)) END AS DECIMAL(38,0)) / 100 AS DECIMAL(12,2)) AS media_ideal
    FROM totals
)
SELECT media_ideal, 'A economia projetada é baseada na média ideal de: ' || CAST(media_ideal AS VARCHAR) AS mensagem FROM mean

WITH codes AS (
    SELECT DISTINCT disease_code, NULLIF(substr(replace(upper(trim(disease_code)), '.', ''), 1, 3), '') AS code3
    FROM extrato_internacoes WHERE disease_code IS NOT NULL
),
g AS (
    SELECT c.code3, g.id_grupo FROM (SELECT DISTINCT code3 FROM codes) c
    JOIN dim_cid10_grupo g ON c.code3 >= g.co_cid_inicio AND c.code3 <= g.co_cid_fim
    QUALIFY row_number() OVER (PARTITION BY c.code3 ORDER BY g.co_cid_inicio DESC, g.id_grupo) = 1
),
ch AS (
    SELECT c.code3, ch.id_capitulo FROM (SELECT DISTINCT code3 FROM codes) c
    JOIN dim_cid10_capitulo ch ON c.code3 >= ch.co_cid_inicio AND c.code3 <= ch.co_cid_fim
    QUALIFY row_number() OVER (PARTITION BY c.code3 ORDER BY ch.co_cid_inicio DESC, ch.id_capitulo) = 1
)
SELECT codes.disease_code, codes.code3, g.id_grupo, ch.id_capitulo
FROM codes LEFT JOIN g ON codes.code3 = g.code3 LEFT JOIN ch ON codes.code3 = ch.code3

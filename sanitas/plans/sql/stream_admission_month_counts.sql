WITH t AS (
    SELECT CASE WHEN regexp_full_match(trim(admission_date), '[0-9]{8}')
                THEN strftime(CAST(try_strptime(trim(admission_date), '%Y%m%d') AS DATE), '%Y-%m') END AS month,
           NULLIF(trim(aih), '') AS aih_key
    FROM extrato_internacoes
)
SELECT month, count(*) AS lines, count(DISTINCT aih_key) AS distinct_aih FROM t GROUP BY month

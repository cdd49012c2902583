WITH lifetimes AS (
    SELECT lsoa_code, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM {{fct_crimes}}
    WHERE lsoa_code IS NOT NULL
    GROUP BY lsoa_code
), centred AS (
    SELECT lsoa_code, month, count(crime_id) AS crimes,
        median(count(crime_id)) OVER (PARTITION BY lsoa_code) AS median_crimes
    FROM lifetimes LEFT JOIN {{fct_crimes}} USING (lsoa_code, month)
    GROUP BY lsoa_code, month
)
SELECT *, median(abs(crimes - median_crimes)) OVER (PARTITION BY lsoa_code) AS deviation,
    (crimes - median_crimes) / greatest(deviation, 1) AS score
FROM centred
QUALIFY score >= 5

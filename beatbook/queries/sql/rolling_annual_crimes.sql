WITH grid AS (
    SELECT *
    FROM (SELECT DISTINCT lsoa_code FROM raw_crimes WHERE lsoa_code IS NOT NULL),
        (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM {{fct_crimes}})
), rolled AS (
    SELECT lsoa_code, month, count(crime_id) AS crimes,
        if(count(*) OVER twelve = 12, sum(count(crime_id)) OVER twelve, NULL)::BIGINT AS rolling_crimes
    FROM grid LEFT JOIN {{fct_crimes}} USING (lsoa_code, month)
    GROUP BY lsoa_code, month
    WINDOW twelve AS (PARTITION BY lsoa_code ORDER BY month ROWS 11 PRECEDING)
)
SELECT *, lag(rolling_crimes, 12) OVER (PARTITION BY lsoa_code ORDER BY month) AS ly_rolling_crimes
FROM rolled

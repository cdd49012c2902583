WITH periods AS (
    SELECT *, year(latest_month) - year(month) AS age, min(age) OVER (PARTITION BY lsoa_code, month(month)) AS newest
    FROM (SELECT lsoa_code, crime_id, month, max(month) OVER () AS latest_month FROM {{fct_crimes}})
    WHERE lsoa_code IS NOT NULL AND age <= 1 AND month(month) <= month(latest_month)
), counted AS (
    SELECT lsoa_code, count(crime_id) FILTER (age = 0) AS cy_crimes, count(crime_id) FILTER (age = 1) AS ly_crimes,
        count(crime_id) FILTER (newest = 1) AS omitted_baseline
    FROM periods
    GROUP BY ALL
)
SELECT lsoa_code, cy_crimes, ly_crimes, cy_crimes - ly_crimes AS crime_change,
    sign(crime_change) * ((20000 * abs(crime_change) + ly_crimes) // nullif(2 * ly_crimes, 0)) / 1e4
        AS crime_change_pct,
    omitted_baseline
FROM counted

WITH periods AS (
    SELECT *, year(latest_month) - year(month) AS age
    FROM (SELECT falls_within, crime_id, month, max(month) OVER () AS latest_month FROM {{fct_crimes}})
    WHERE age <= 1 AND month(month) <= month(latest_month)
), counted AS (
    SELECT falls_within, latest_month, count(crime_id) FILTER (age = 0) AS cy_crimes,
        count(crime_id) FILTER (age = 1) AS ly_crimes
    FROM periods
    GROUP BY latest_month, ROLLUP (falls_within)
)
SELECT *, cy_crimes - ly_crimes AS crime_change,
    sign(crime_change) * ((20000 * abs(crime_change) + ly_crimes) // nullif(2 * ly_crimes, 0)) / 1e4 AS crime_change_pct
FROM counted

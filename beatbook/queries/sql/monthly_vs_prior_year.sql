WITH moved_on AS (
    SELECT lsoa_code, (month + INTERVAL 12 MONTH)::DATE AS month, count(crime_id) AS ly_crimes
    FROM {{fct_crimes}}
    GROUP BY ALL
)
SELECT lsoa_code, month, crimes AS cy_crimes, ly_crimes, crimes - ly_crimes AS crime_change,
    sign(crime_change) * ((20000 * abs(crime_change) + ly_crimes) // nullif(2 * ly_crimes, 0)) / 1e4
        AS crime_change_pct,
    longitude, latitude
FROM {{latest_year_rows}} LEFT JOIN moved_on USING (lsoa_code, month)

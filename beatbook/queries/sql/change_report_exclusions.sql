WITH crimes AS (
    SELECT *, count(lsoa_code) OVER (PARTITION BY falls_within) AS coded_rows, max(year(month)) OVER () AS latest_year
    FROM {{fct_crimes}}
)
SELECT falls_within,
       CASE WHEN coded_rows = 0 THEN 'no_geography' WHEN lsoa_code IS NULL THEN 'missing_code'
            WHEN coalesce(ly_crimes, 0) < 20 THEN 'low_baseline' ELSE 'mapped' END AS reason,
       count(crime_id) AS crimes, count(*) - count(crime_id) AS rows_without_id, count(DISTINCT lsoa_code) AS areas,
       count(crime_id) / nullif(sum(count(crime_id)) OVER (PARTITION BY falls_within), 0) AS share
FROM crimes LEFT JOIN {{ytd_vs_prior_year}} USING (lsoa_code)
WHERE year(month) = latest_year
GROUP BY falls_within, reason

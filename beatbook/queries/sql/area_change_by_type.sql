WITH crimes AS (FROM {{fct_crimes}}),
active AS (SELECT lsoa_code, month FROM {{monthly_vs_prior_year}}),
changes AS (
    SELECT lsoa_code, crime_type,
           count(crime_id) FILTER (c.month = a.month) - count(crime_id) FILTER (c.month < a.month) AS change
    FROM active a JOIN crimes c USING (lsoa_code)
    WHERE date_diff('month', c.month, a.month) IN (0, 12)
    GROUP BY ALL
),
explained AS (
    SELECT lsoa_code AS area,
           first(crime_type ORDER BY change DESC, crime_type) FILTER (change > 0) AS rising_type,
           greatest(max(change), 0) AS rise,
           first(crime_type ORDER BY change, crime_type) FILTER (change < 0) AS falling_type,
           greatest(-min(change), 0) AS fall
    FROM changes
    GROUP BY lsoa_code
)
SELECT lsoa_code, crime_change, rising_type, rise, falling_type, fall
FROM {{ytd_vs_prior_year}} LEFT JOIN explained ON area = lsoa_code AND crime_change IS NOT NULL

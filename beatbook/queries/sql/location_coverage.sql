WITH sorted AS (
    SELECT crime_id,
        CASE
            WHEN lsoa_code IS NOT NULL THEN 'Mapped'
            WHEN count(lsoa_code) OVER (PARTITION BY falls_within) = 0 THEN 'Northern Ireland (no LSOA geography)'
            ELSE 'Missing LSOA code'
        END AS category
    FROM raw_crimes
    UNION ALL VALUES (NULL, 'Mapped'), (NULL, 'Northern Ireland (no LSOA geography)'), (NULL, 'Missing LSOA code')
)
SELECT category, count(crime_id) AS crimes,
    count(crime_id) / (SELECT nullif(count(crime_id), 0) FROM raw_crimes) AS share
FROM sorted
GROUP BY category

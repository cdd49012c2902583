SELECT * EXCLUDE (ingested_at, source_month) REPLACE (strptime(month, '%Y-%m')::DATE AS month)
FROM raw_crimes

SELECT crime_id, count(*) AS n_records, count(DISTINCT month) AS months, count(DISTINCT falls_within) AS forces
FROM raw_crimes
WHERE crime_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1

SELECT reported_by, falls_within, count(*) AS row_count, count(crime_id) AS crimes, count(*) / max(total) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY falls_within) AS total FROM raw_crimes)
WHERE reported_by <> falls_within
GROUP BY ALL

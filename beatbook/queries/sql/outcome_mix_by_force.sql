WITH results AS (
    SELECT falls_within, crime_type, if(updates = 0, 'No update', coalesce(outcome_type, 'Not recorded')) AS result
    FROM raw_crimes JOIN {{crime_latest_outcome}} USING (id, crime_id)
    QUALIFY row_number() OVER (PARTITION BY crime_id ORDER BY month, id) = 1
)
SELECT falls_within, crime_type, result, count(*) AS cases,
    count(*) / sum(count(*)) OVER (PARTITION BY falls_within, crime_type) AS share
FROM results
GROUP BY falls_within, crime_type, result

WITH crimes AS (FROM {{fct_crimes}}),
cases AS (
    SELECT crime_id, falls_within, month AS reported
    FROM crimes
    WHERE crime_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY crime_id ORDER BY month, id) = 1
),
lives AS (
    SELECT c.crime_id, c.falls_within, reported, min(o.month) AS updated
    FROM cases c LEFT JOIN {{fct_outcomes}} o ON o.crime_id = c.crime_id AND o.month >= reported
    GROUP BY ALL
),
span AS (SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM crimes)
SELECT falls_within, month, count(*) FILTER (reported = month) AS opened, count(*) FILTER (updated = month) AS answered,
       count(*) FILTER (reported <= month AND (updated IS NULL OR updated > month)) AS backlog
FROM (SELECT *, unnest((FROM span))::DATE AS month FROM lives)
GROUP BY falls_within, month

WITH gaps AS (
    SELECT longitude, latitude, search_date + search_time::TIME AS utc,
        utc > lag(utc) OVER (PARTITION BY longitude, latitude ORDER BY utc) + INTERVAL 30 MINUTE AS is_start
    FROM {{fct_stop_and_search}}
    WHERE search_date IS NOT NULL AND abs(longitude) + abs(latitude) > 0
)
SELECT longitude, latitude, timezone('UTC', min(utc)) AS started_at, timezone('UTC', max(utc)) AS ended_at,
    count(*) AS searches
FROM (SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY longitude, latitude ORDER BY utc) AS burst FROM gaps)
GROUP BY longitude, latitude, burst
HAVING count(*) >= 5

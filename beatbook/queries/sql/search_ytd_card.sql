WITH periods AS (
    SELECT *, year(latest_month) - year(month) AS age
    FROM (SELECT legislation, month, max(month) OVER () AS latest_month FROM {{fct_stop_and_search}})
    WHERE age <= 1 AND month(month) <= month(latest_month)
), counted AS (
    SELECT is_total, if(is_total, NULL, legislation) AS legislation, latest_month,
        count(*) FILTER (age = 0) AS cy_searches, count(*) FILTER (age = 1) AS ly_searches
    FROM periods, (VALUES (true), (false)) AS levels(is_total)
    GROUP BY ALL
)
SELECT *, cy_searches - ly_searches AS search_change,
    sign(search_change) * ((20000 * abs(search_change) + ly_searches) // nullif(2 * ly_searches, 0)) / 1e4
        AS search_change_pct
FROM counted

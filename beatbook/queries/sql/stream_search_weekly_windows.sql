SELECT search_date - days::INT AS window_start, legislation, count(*) AS searches
FROM {{fct_stop_and_search}}, range(7) AS week(days)
WHERE search_date IS NOT NULL
GROUP BY ALL

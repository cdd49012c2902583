SELECT search_hour::INT AS search_hour, count(id) AS searches, count(id) / nullif(sum(count(id)) OVER (), 0) AS share
FROM range(24) AS hours(search_hour)
LEFT JOIN {{fct_stop_and_search}} ON hour(search_time::TIME) = search_hour
GROUP BY search_hour

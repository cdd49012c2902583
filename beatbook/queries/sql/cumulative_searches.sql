WITH searches AS (
    SELECT id, month FROM {{fct_stop_and_search}}
), running AS (
    SELECT month, count(id) AS searches, (sum(count(id)) OVER (PARTITION BY year(month) ORDER BY month))::BIGINT
        AS cumulative
    FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM searches)
    LEFT JOIN searches USING (month)
    GROUP BY month
)
SELECT *, lag(cumulative, 12) OVER (ORDER BY month) AS ly_cumulative
FROM running

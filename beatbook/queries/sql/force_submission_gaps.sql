WITH sent AS (
    SELECT falls_within, 'crimes' AS dataset, month FROM {{fct_crimes}}
    UNION SELECT falls_within, 'outcomes', month FROM {{fct_outcomes}}
), missing AS (
    SELECT *
    FROM (SELECT DISTINCT falls_within FROM sent), (VALUES ('crimes'), ('outcomes')) AS datasets(dataset),
        (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM sent)
    EXCEPT SELECT * FROM sent
)
SELECT falls_within, dataset, min(month) AS first_month, max(month) AS last_month, count(*)::INT AS months
FROM (
    SELECT *, 12 * year(month) + month(month) - row_number() OVER (PARTITION BY falls_within, dataset ORDER BY month)
        AS run
    FROM missing
)
GROUP BY falls_within, dataset, run

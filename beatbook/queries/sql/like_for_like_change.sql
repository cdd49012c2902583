WITH crimes AS (FROM {{fct_crimes}}),
latest AS (SELECT max(month) AS month FROM crimes),
sent AS (
    SELECT falls_within, month(month) AS calendar_month, year((FROM latest)) - year(month) AS age,
           count(crime_id) AS crimes
    FROM crimes
    WHERE month(month) <= month((FROM latest))
    GROUP BY falls_within, month
),
paired AS (
    SELECT falls_within, cy.crimes AS cy, ly.crimes AS ly, cy.crimes + ly.crimes IS NOT NULL AS compared
    FROM (FROM sent WHERE age = 0) cy FULL JOIN (FROM sent WHERE age = 1) ly USING (falls_within, calendar_month)
),
totals AS (
    SELECT falls_within,
           count(*) FILTER (compared) AS months_compared, count(*) FILTER (NOT compared) AS months_left_out,
           sum(if(compared, cy, 0))::BIGINT AS cy_crimes, sum(if(compared, ly, 0))::BIGINT AS ly_crimes
    FROM paired
    GROUP BY ROLLUP (falls_within)
    HAVING count(*) > 0
)
SELECT *, cy_crimes - ly_crimes AS crime_change,
       sign(crime_change) * ((20000 * abs(crime_change) + ly_crimes) // nullif(2 * ly_crimes, 0)) / 1e4
           AS crime_change_pct
FROM totals

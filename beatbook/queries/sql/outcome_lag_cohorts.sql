WITH first_rows AS (
    SELECT * FROM {{fct_crimes}}
    WHERE crime_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY crime_id ORDER BY month, id) = 1
), lags AS (
    SELECT crime.crime_id, crime.month, crime_type,
        min(date_diff('month', crime.month, outcome.month))::INT AS lag_months
    FROM first_rows AS crime
    LEFT JOIN {{fct_outcomes}} AS outcome ON outcome.crime_id = crime.crime_id AND outcome.month >= crime.month
    GROUP BY ALL
)
SELECT DISTINCT month, crime_type, lag_months,
    count(*) OVER (PARTITION BY month, crime_type, lag_months) AS cases,
    count(*) OVER (PARTITION BY month, crime_type) AS cohort_cases,
    cume_dist() OVER (PARTITION BY month, crime_type ORDER BY lag_months NULLS LAST) AS cumulative_share
FROM lags
QUALIFY lag_months IS NOT NULL

WITH entries AS (
    SELECT * FROM {{fct_outcomes}}
    WHERE crime_id IS NOT NULL AND outcome_type IS NOT NULL
    QUALIFY outcome_type IS DISTINCT FROM lag(outcome_type) OVER (PARTITION BY crime_id ORDER BY month, id)
), steps AS (
    SELECT outcome_type AS from_outcome, lead(outcome_type) OVER history AS to_outcome,
        date_diff('month', month, lead(month) OVER history) AS months
    FROM entries
    WINDOW history AS (PARTITION BY crime_id ORDER BY month, id)
)
SELECT from_outcome, to_outcome, count(*) AS moves, avg(months) AS mean_months
FROM steps
WHERE to_outcome IS NOT NULL
GROUP BY ALL

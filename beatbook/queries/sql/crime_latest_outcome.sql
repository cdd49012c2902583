WITH latest AS (
    SELECT crime_id, count(*) OVER (PARTITION BY crime_id) AS updates, month AS outcome_month, outcome_type
    FROM {{fct_outcomes}}
    QUALIFY row_number() OVER (PARTITION BY crime_id ORDER BY month DESC, id DESC) = 1
)
SELECT id, crime_id, last_outcome_category, coalesce(updates, 0) AS updates, outcome_month, outcome_type,
    outcome_type = last_outcome_category AS agrees
FROM raw_crimes LEFT JOIN latest USING (crime_id)

SELECT crime_id, id AS outcome_id, month, falls_within, outcome_type,
    min(month) OVER (PARTITION BY crime_id) AS first_month
FROM {{fct_outcomes}}
WHERE crime_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY crime_id ORDER BY month DESC, id DESC) = 1

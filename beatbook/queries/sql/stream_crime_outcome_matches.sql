SELECT crime.id AS crime_row_id, outcome.id AS outcome_row_id, crime_id, crime_type, outcome_type,
    date_diff('month', crime.month, outcome.month)::INT AS lag_months
FROM {{fct_crimes}} AS crime JOIN {{fct_outcomes}} AS outcome USING (crime_id)
WHERE lag_months BETWEEN 0 AND 12

SELECT DISTINCT crime_id, month, outcome_type FROM {{fct_outcomes}} WHERE crime_id IS NOT NULL

SELECT crime_id, month, falls_within, outcome_type, count(*) AS n_records
FROM {{fct_outcomes}}
GROUP BY ALL
HAVING count(*) > 1

SELECT id, crime_id, month, falls_within, lsoa_code, outcome_type
FROM {{fct_outcomes}} ANTI JOIN raw_crimes USING (crime_id)
WHERE crime_id IS NOT NULL

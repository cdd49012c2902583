SELECT count(*) FILTER (crime_id IS NOT NULL) AS crimes, month, lsoa_code, lsoa_name, falls_within, crime_type
FROM {{fct_crimes}}
GROUP BY ALL

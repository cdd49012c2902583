SELECT month, crime_type, falls_within, count(crime_id) AS falls_within_crimes
FROM {{fct_crimes}}
GROUP BY ALL

SELECT count(crime_id) AS crimes, month, crime_type
FROM {{fct_crimes}}
GROUP BY ALL

SELECT falls_within, crime_type, crime_year, count(*) AS row_count, count(crime_id) AS crimes,
    count(DISTINCT crime_id) AS distinct_crimes, count(DISTINCT lsoa_code) AS areas
FROM (SELECT *, left(month, 4)::INT AS crime_year FROM raw_crimes)
GROUP BY CUBE (falls_within, crime_type, crime_year)
HAVING count(*) > 0

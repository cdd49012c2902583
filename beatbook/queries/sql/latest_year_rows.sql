SELECT *
FROM {{crimes_by_lsoa_latlong_month}}
WHERE lsoa_code IS NOT NULL AND year(month) = (SELECT left(max(month), 4)::INT FROM raw_crimes)

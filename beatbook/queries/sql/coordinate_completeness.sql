SELECT level, lsoa_code IS NOT NULL AS has_lsoa, count(*) AS row_count,
    count(*) - count(longitude + latitude) AS null_coordinates,
    count(*) FILTER (longitude = 0 AND latitude = 0) AS zero_coordinates
FROM (
    SELECT 'crime' AS level, lsoa_code, longitude, latitude FROM raw_crimes
    UNION ALL SELECT 'area_month', lsoa_code, longitude, latitude FROM {{crimes_by_lsoa_latlong_month}}
)
GROUP BY ALL

WITH sites AS (
    SELECT DISTINCT longitude AS x, latitude AS y, lsoa_code
    FROM raw_crimes
    WHERE lsoa_code IS NOT NULL AND abs(longitude) + abs(latitude) > 0
), nearest AS (
    SELECT id, lsoa_code,
        2 * 6371000 * asin(sqrt(sin(radians(y - latitude) / 2) ** 2
            + cos(radians(y)) * cos(radians(latitude)) * sin(radians(x - longitude) / 2) ** 2)) AS distance_m
    FROM raw_stop_and_search JOIN sites ON y BETWEEN latitude - 0.01 AND latitude + 0.01
    WHERE abs(longitude) + abs(latitude) > 0 AND distance_m <= 1000
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance_m, lsoa_code) = 1
)
SELECT lsoa_code, left(month, 4)::INT AS calendar_year, count(search_id) AS searches, count(crime_id) AS crimes,
    count(search_id) / nullif(count(crime_id), 0) AS searches_per_crime
FROM (
    SELECT lsoa_code, month, id AS search_id FROM raw_stop_and_search LEFT JOIN nearest USING (id)
    UNION ALL BY NAME SELECT lsoa_code, month, crime_id FROM raw_crimes
)
GROUP BY ALL

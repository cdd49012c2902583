SELECT zoom, floor((longitude * 1000000)::BIGINT / size)::BIGINT AS cell_x,
    floor((latitude * 1000000)::BIGINT / size)::BIGINT AS cell_y,
    left(month, 4)::INT AS crime_year, count(*) AS crimes, count(*) - count(lsoa_code) AS unmapped_crimes
FROM raw_crimes, (VALUES (1, 100000), (2, 10000), (3, 1000)) AS zooms(zoom, size)
WHERE crime_id IS NOT NULL AND abs(longitude) + abs(latitude) > 0
GROUP BY ALL

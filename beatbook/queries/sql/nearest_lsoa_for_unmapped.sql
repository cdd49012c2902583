WITH located AS (
    SELECT * FROM raw_crimes WHERE abs(longitude) + abs(latitude) > 0
), distances AS (
    SELECT id, code,
        2 * 6371000 * asin(sqrt(sin(radians(y - latitude) / 2) ** 2
            + cos(radians(y)) * cos(radians(latitude)) * sin(radians(x - longitude) / 2) ** 2)) AS distance_m
    FROM located
    JOIN (SELECT DISTINCT longitude AS x, latitude AS y, lsoa_code AS code FROM located WHERE lsoa_code IS NOT NULL)
        ON y BETWEEN latitude - 0.01 AND latitude + 0.01
    WHERE lsoa_code IS NULL AND distance_m <= 1000
)
SELECT id, first(code ORDER BY distance_m, code) AS suggested_lsoa_code, min(distance_m) AS distance_m
FROM located LEFT JOIN distances USING (id)
WHERE lsoa_code IS NULL
GROUP BY id

WITH named AS (
    SELECT falls_within, longitude, latitude, location, count(*) AS n
    FROM raw_crimes
    WHERE crime_id IS NOT NULL AND abs(longitude) + abs(latitude) > 0
    GROUP BY ALL
), points AS (
    SELECT falls_within, longitude, latitude, sum(n)::BIGINT AS crimes,
        first(location ORDER BY location IS NULL, n DESC, location) AS location
    FROM named
    GROUP BY falls_within, longitude, latitude
)
SELECT falls_within, (row_number() OVER (PARTITION BY falls_within ORDER BY crimes DESC, longitude, latitude))::INT
    AS position,
    longitude, latitude, location, crimes, crimes / sum(crimes) OVER (PARTITION BY falls_within) AS share
FROM points
QUALIFY position <= 10

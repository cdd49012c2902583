WITH points AS (
    SELECT falls_within, year(month)::INT AS crime_year, longitude, latitude, count(*) AS here
    FROM {{fct_crimes}}
    WHERE crime_id IS NOT NULL AND abs(longitude) + abs(latitude) > 0
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER busiest AS place, sum(here) OVER busiest AS reached,
           sum(here) OVER (PARTITION BY falls_within, crime_year) AS total
    FROM points
    WINDOW busiest AS (PARTITION BY falls_within, crime_year ORDER BY here DESC, longitude, latitude)
)
SELECT falls_within, crime_year, sum(here)::BIGINT AS crimes, count(*) AS points,
       min(place) FILTER (2 * reached >= total) AS points_for_half,
       (count(*) + 1 - 2 * sum(place * here) / sum(here)) / count(*) AS gini
FROM ranked
GROUP BY falls_within, crime_year

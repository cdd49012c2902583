WITH lifetimes AS (
    SELECT lsoa_code, first(lsoa_name ORDER BY month DESC, id DESC) FILTER (lsoa_name IS NOT NULL) AS lsoa_name,
        count(DISTINCT lsoa_name) AS names, min(month) AS first_month, max(month) AS last_month
    FROM {{fct_crimes}}
    GROUP BY lsoa_code
), forces AS (
    SELECT lsoa_code, first(falls_within ORDER BY n DESC, falls_within) AS main_force
    FROM (SELECT lsoa_code, falls_within, count(*) AS n FROM raw_crimes GROUP BY ALL)
    GROUP BY ALL
), centres AS (
    SELECT lsoa_code, count(*) AS n, sum((longitude * 1000000)::BIGINT) AS x, sum((latitude * 1000000)::BIGINT) AS y
    FROM raw_crimes
    WHERE abs(longitude) + abs(latitude) > 0
    GROUP BY ALL
)
SELECT lsoa_code, lsoa_name, names, main_force, first_month, last_month,
    sign(x) * ((abs(x) + 50 * n) // (100 * n)) / 1e4 AS longitude,
    sign(y) * ((abs(y) + 50 * n) // (100 * n)) / 1e4 AS latitude
FROM lifetimes JOIN forces USING (lsoa_code) LEFT JOIN centres USING (lsoa_code)

-- Means are rounded in whole numbers, because DuckDB divides decimals as floats.
WITH totals AS (
    SELECT count(crime_id) AS crimes, lsoa_code, month,
        sum((longitude * 1000000)::BIGINT) AS x, nullif(count(longitude), 0) AS xs,
        sum((latitude * 1000000)::BIGINT) AS y, nullif(count(latitude), 0) AS ys
    FROM {{fct_crimes}}
    GROUP BY ALL
)
SELECT crimes, lsoa_code, month,
    sign(x) * ((abs(x) + 50 * xs) // (100 * xs)) / 1e4 AS longitude,
    sign(y) * ((abs(y) + 50 * ys) // (100 * ys)) / 1e4 AS latitude
FROM totals

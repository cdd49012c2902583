WITH totals AS (
    SELECT lsoa_code, sum(cy_crimes)::BIGINT AS cy_crimes, sum(ly_crimes)::BIGINT AS ly_crimes,
        sum(round(longitude * 1e4)::BIGINT) AS x, nullif(count(longitude), 0) AS xs,
        sum(round(latitude * 1e4)::BIGINT) AS y, nullif(count(latitude), 0) AS ys
    FROM {{monthly_vs_prior_year}}
    GROUP BY ALL
)
SELECT lsoa_code, cy_crimes, ly_crimes, cy_crimes - ly_crimes AS crime_change,
    sign(crime_change) * ((20000 * abs(crime_change) + ly_crimes) // nullif(2 * ly_crimes, 0)) / 1e4
        AS crime_change_pct,
    sign(x) * ((2 * abs(x) + xs) // (2 * xs)) / 1e4 AS longitude,
    sign(y) * ((2 * abs(y) + ys) // (2 * ys)) / 1e4 AS latitude,
    {{comparison_period}} AS comparison_period
FROM totals

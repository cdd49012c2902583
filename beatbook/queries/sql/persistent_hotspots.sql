WITH hot AS (
    SELECT * FROM {{crimes_by_lsoa_latlong_month}}
    WHERE lsoa_code IS NOT NULL AND crimes > 0
    QUALIFY 10 * (rank() OVER (PARTITION BY month ORDER BY crimes DESC) - 1) < count(*) OVER (PARTITION BY month)
)
SELECT lsoa_code, min(month) AS first_month, max(month) AS last_month, count(*)::INT AS months,
    sum(crimes)::BIGINT AS crimes
FROM (SELECT *, 12 * year(month) + month(month) - row_number() OVER (PARTITION BY lsoa_code ORDER BY month) AS run
    FROM hot)
GROUP BY lsoa_code, run
HAVING count(*) >= 3

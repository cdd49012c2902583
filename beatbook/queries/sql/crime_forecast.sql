WITH series AS (
    SELECT *, 12 * year(month) + month(month) AS x FROM {{crime_trend}}
), fits AS (
    SELECT falls_within, count(*) AS n, avg(x) AS mean_x, avg(crimes) AS mean_y, max(slope) AS slope,
        count(*) * var_pop(x) AS sxx, sum((crimes - trend) ** 2) / nullif(greatest(count(*) - 2, 0), 0) AS variance
    FROM series
    GROUP BY ALL
), ahead AS (
    SELECT (latest + to_months(step::INT))::DATE AS month, latest_x + step AS x
    FROM (SELECT max(month) AS latest, max(x) AS latest_x FROM series), generate_series(1, 6) AS steps(step)
)
SELECT falls_within, month, mean_y + slope * (x - mean_x) AS forecast, forecast - margin AS lower,
    forecast + margin AS upper
FROM (SELECT *, 1.96 * sqrt(variance * (1 + 1 / n + (x - mean_x) ** 2 / nullif(sxx, 0))) AS margin FROM fits, ahead)

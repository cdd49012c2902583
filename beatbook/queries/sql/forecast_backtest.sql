WITH series AS (
    SELECT falls_within, 12 * year(month) + month(month) AS x, count(crime_id) AS y FROM {{fct_crimes}} GROUP BY ALL
), trials AS (
    SELECT target.falls_within, horizon::INT AS horizon, target.x, target.y, last_year.y AS naive,
        regr_slope(known.y, known.x) AS slope, regr_intercept(known.y, known.x) AS intercept
    FROM series AS target
    JOIN series AS last_year ON last_year.falls_within = target.falls_within AND last_year.x = target.x - 12
    JOIN series AS known ON known.falls_within = target.falls_within
    JOIN generate_series(1, 6) AS horizons(horizon) ON known.x <= target.x - horizon
    GROUP BY ALL
    HAVING count(*) >= 12
)
SELECT falls_within, horizon, count(*) AS trials,
    avg(abs(y - intercept - slope * x)) AS trend_mae, avg(abs(y - naive)) AS naive_mae
FROM trials
GROUP BY ALL

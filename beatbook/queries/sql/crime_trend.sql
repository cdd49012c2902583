WITH series AS (
    SELECT falls_within, month, 12 * year(month) + month(month) AS x, count(crime_id) AS crimes
    FROM {{fct_crimes}}
    GROUP BY ALL
), lines AS (
    SELECT falls_within, regr_slope(crimes, x) AS slope, regr_intercept(crimes, x) AS intercept
    FROM series
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT falls_within, month, crimes, slope, intercept + slope * x AS trend
FROM series LEFT JOIN lines USING (falls_within)

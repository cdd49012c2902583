WITH series AS (
    SELECT falls_within, month, count(crime_id) AS y FROM {{fct_crimes}} GROUP BY ALL
), splits AS (
    SELECT falls_within, split.month AS change_month,
        count(*) FILTER (other.month < split.month) AS k, sum(other.y) FILTER (other.month < split.month) AS a,
        count(*) FILTER (other.month >= split.month) AS m, sum(other.y) FILTER (other.month >= split.month) AS b
    FROM series AS split JOIN series AS other USING (falls_within)
    GROUP BY ALL
)
SELECT falls_within, change_month, a / k AS mean_before, b / m AS mean_after,
    mean_after / nullif(mean_before, 0) AS ratio
FROM splits
WHERE k >= 6 AND m >= 6
QUALIFY row_number() OVER (PARTITION BY falls_within ORDER BY (a * a * m + b * b * k) / (k * m) DESC, change_month) = 1

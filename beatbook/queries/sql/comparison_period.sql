SELECT printf('%04d-%02d - %04d-%02d vs %04d-%02d - %04d-%02d', y, lo, y, hi, y - 1, lo, y - 1, hi) AS comparison_period
FROM (SELECT year(month) AS y, min(month(month)) AS lo, max(month(month)) AS hi FROM {{latest_year_rows}} GROUP BY ALL)

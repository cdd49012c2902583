SELECT *, crimes / greatest(sum(crimes) OVER (PARTITION BY falls_within), 1) AS share,
    (row_number() OVER (PARTITION BY falls_within ORDER BY crimes DESC, crime_type))::INT AS position,
    position <= 5 AS in_top_five
FROM (SELECT falls_within, crime_type, count(crime_id) AS crimes FROM raw_crimes GROUP BY crime_type,
    ROLLUP (falls_within))

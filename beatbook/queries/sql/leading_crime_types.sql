SELECT falls_within, month,
    (row_number() OVER (PARTITION BY falls_within, month ORDER BY falls_within_crimes DESC, crime_type))::INT
        AS position,
    crime_type, falls_within_crimes AS crimes
FROM {{force_totals}}
QUALIFY position <= 5

SELECT falls_within, count(*) AS row_count, count(*) - count(lsoa_code) AS missing,
    avg((lsoa_code IS NULL)::INT) AS missing_share, count(lsoa_code) = 0 AS structural
FROM raw_crimes
GROUP BY ALL

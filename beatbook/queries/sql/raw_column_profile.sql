WITH texts AS (
    SELECT 'raw_crimes' AS table_name, *
    FROM (SELECT * EXCLUDE (id, longitude, latitude, ingested_at), true AS is_row FROM raw_crimes
        UNION ALL BY NAME SELECT false AS is_row)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_row)))
    UNION ALL
    SELECT 'raw_outcomes', *
    FROM (SELECT * EXCLUDE (id, longitude, latitude, ingested_at), true AS is_row FROM raw_outcomes
        UNION ALL BY NAME SELECT false AS is_row)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_row)))
    UNION ALL
    SELECT 'raw_stop_and_search', *
    FROM (SELECT * EXCLUDE (id, longitude, latitude, ingested_at), true AS is_row FROM raw_stop_and_search
        UNION ALL BY NAME SELECT false AS is_row)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_row)))
)
SELECT table_name, column_name, count(*) FILTER (is_row) AS row_count,
    count(*) FILTER (is_row AND value IS NULL) AS nulls,
    count(DISTINCT value) AS distinct_values, count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS padded,
    max(length(value))::INT AS max_length
FROM texts
GROUP BY ALL

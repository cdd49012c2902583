WITH street AS (
    SELECT month, falls_within, count(*) AS n FROM {{fct_crimes}} GROUP BY ALL
), updates AS (
    SELECT month, falls_within, count(*) AS n, count(DISTINCT crime_id) AS ids FROM {{fct_outcomes}} GROUP BY ALL
), shared AS (
    SELECT month, falls_within, count(DISTINCT crime_id) AS ids
    FROM {{fct_outcomes}} SEMI JOIN {{fct_crimes}} USING (month, falls_within, crime_id)
    GROUP BY ALL
)
SELECT month, falls_within, coalesce(street.n, 0) AS street_rows, coalesce(updates.n, 0) AS outcome_rows,
    coalesce(updates.ids, 0) AS outcome_ids, coalesce(shared.ids, 0) AS matched_ids
FROM street FULL JOIN updates USING (month, falls_within) LEFT JOIN shared USING (month, falls_within)

WITH areas AS (
    SELECT lsoa_code, cy_crimes, ly_crimes,
           sum(cy_crimes) FILTER (ly_crimes IS NOT NULL) OVER ()
               / nullif(sum(cy_crimes + ly_crimes) OVER (), 0) AS chance
    FROM {{ytd_vs_prior_year}}
)
SELECT lsoa_code, cy_crimes, ly_crimes, (cy_crimes + ly_crimes) * chance AS expected_crimes,
       (cy_crimes - expected_crimes) / nullif(sqrt(expected_crimes * (1 - chance)), 0) AS z_score,
       CASE WHEN ly_crimes IS NULL THEN 'no baseline'
            WHEN z_score >= 3 THEN 'above' WHEN z_score <= -3 THEN 'below' ELSE 'in line' END AS signal
FROM areas

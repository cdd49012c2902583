-- Correctly built tables can fail only on crime types and on coordinates.
WITH found AS (
    SELECT (SELECT count(*) FROM {{check_accepted_values}}) AS types,
        count(*) - count(longitude) AS longitudes, count(*) - count(latitude) AS latitudes
    FROM {{ytd_vs_prior_year}}
), declared(table_name, checks) AS (
    VALUES
        ('fct_crimes', ['unique id', 'not_null id']),
        ('agg_crimes_by_lsoa_force_month_category',
            ['unique_combination grain', 'not_null month', 'not_null crime_type', 'accepted_values crime_type']),
        ('agg_crimes_by_month_category',
            ['unique_combination grain', 'not_null month', 'not_null crime_type', 'accepted_values crime_type']),
        ('agg_crimes_by_lsoa_latlong_month', ['unique_combination grain', 'not_null month']),
        ('agg_crimes_by_lsoa_monthly_vs_prior_year', ['unique_combination grain', 'not_null month']),
        ('agg_crimes_by_lsoa_ytd_vs_prior_year',
            ['unique_combination grain', 'not_null lsoa_code', 'not_null longitude', 'not_null latitude'])
)
SELECT table_name, split_part(rule, ' ', 1) AS check_name, split_part(rule, ' ', 2) AS column_name,
    CASE rule
        WHEN 'accepted_values crime_type' THEN types
        WHEN 'not_null longitude' THEN longitudes
        WHEN 'not_null latitude' THEN latitudes
        ELSE 0
    END AS failures,
    failures = 0 AS passed
FROM found, declared, unnest(checks) AS rules(rule)

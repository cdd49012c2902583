WITH found AS (
    SELECT EXISTS (FROM {{check_accepted_values}}) AS bad_types,
        EXISTS (FROM {{ytd_vs_prior_year}} WHERE longitude IS NULL OR latitude IS NULL) AS no_coordinates,
        (SELECT count(date) + count(part_of_policing_operation) + count(outcome_linked_to_object_of_search)
            + count(removal_of_more_than_outer_clothing) FROM raw_stop_and_search)
        > (SELECT count(search_date) + count(part_of_policing_operation) + count(outcome_linked_to_object_of_search)
            + count(removal_of_more_than_outer_clothing) FROM {{fct_stop_and_search}}) AS unreadable
)
SELECT table_name, status, NOT (bad_types OR no_coordinates OR unreadable) AS run_ok
FROM found, LATERAL (
    VALUES
        ('fct_crimes', 'passed'),
        ('fct_outcomes', 'passed'),
        ('fct_stop_and_search', if(unreadable, 'failed', 'passed')),
        ('agg_crimes_by_lsoa_force_month_category', if(bad_types, 'failed', 'passed')),
        ('agg_crimes_by_month_category', if(bad_types, 'skipped', 'passed')),
        ('agg_crimes_by_lsoa_force_month_category_dist', if(bad_types, 'skipped', 'passed')),
        ('agg_crimes_by_lsoa_latlong_month', 'passed'),
        ('agg_crimes_by_lsoa_monthly_vs_prior_year', 'passed'),
        ('agg_crimes_by_lsoa_ytd_vs_prior_year', if(no_coordinates, 'failed', 'passed'))
) AS built(table_name, status)

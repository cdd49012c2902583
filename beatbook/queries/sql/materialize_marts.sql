SELECT 'fct_crimes' AS table_name, count(*) AS row_count, count(crime_id) AS crimes FROM raw_crimes
UNION ALL SELECT 'fct_outcomes', count(*), NULL FROM raw_outcomes
UNION ALL SELECT 'fct_stop_and_search', count(*), NULL FROM raw_stop_and_search
UNION ALL SELECT 'agg_crimes_by_lsoa_force_month_category',
    count(DISTINCT (month, lsoa_code, lsoa_name, falls_within, crime_type)), count(crime_id) FROM raw_crimes
UNION ALL SELECT 'agg_crimes_by_month_category', count(DISTINCT (month, crime_type)), count(crime_id) FROM raw_crimes
UNION ALL SELECT 'agg_crimes_by_lsoa_force_month_category_dist',
    count(DISTINCT (month, crime_type, falls_within)), count(crime_id) FROM raw_crimes
UNION ALL SELECT 'agg_crimes_by_lsoa_latlong_month', count(DISTINCT (lsoa_code, month)), count(crime_id) FROM raw_crimes
UNION ALL SELECT 'agg_crimes_by_lsoa_monthly_vs_prior_year',
    count(*), coalesce(sum(crimes), 0)::BIGINT FROM {{latest_year_rows}}
UNION ALL SELECT 'agg_crimes_by_lsoa_ytd_vs_prior_year',
    count(DISTINCT lsoa_code), coalesce(sum(crimes), 0)::BIGINT FROM {{latest_year_rows}}

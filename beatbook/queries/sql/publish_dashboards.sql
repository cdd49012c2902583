SELECT 'chart_location_coverage' AS table_name, count(*) AS row_count FROM {{location_coverage}}
UNION ALL SELECT 'chart_crime_ytd_card', count(*) FROM {{crime_ytd_card}}
UNION ALL SELECT 'chart_like_for_like_change', count(*) FROM {{like_for_like_change}}
UNION ALL SELECT 'chart_crime_trend', count(*) FROM {{crime_trend}}
UNION ALL SELECT 'chart_crime_forecast', count(*) FROM {{crime_forecast}}
UNION ALL SELECT 'chart_leading_crime_types', count(*) FROM {{leading_crime_types}}
UNION ALL SELECT 'chart_top_crime_categories', count(*) FROM {{top_crime_categories}}
UNION ALL SELECT 'chart_search_ytd_card', count(*) FROM {{search_ytd_card}}
UNION ALL SELECT 'chart_cumulative_searches', count(*) FROM {{cumulative_searches}}
UNION ALL SELECT 'chart_search_outcomes_by_legislation', count(*) FROM {{search_outcomes_by_legislation}}
UNION ALL SELECT 'chart_searches_by_hour', count(*) FROM {{searches_by_hour}}

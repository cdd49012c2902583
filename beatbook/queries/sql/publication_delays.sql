WITH dated AS (
    SELECT 'raw_crimes' AS table_name, source_month, (month || '-01')::DATE AS happened FROM raw_crimes
    UNION ALL
    SELECT 'raw_outcomes', source_month, (month || '-01')::DATE FROM raw_outcomes
    UNION ALL
    SELECT 'raw_stop_and_search', source_month, search_date
    FROM raw_stop_and_search JOIN {{stg_stop_and_search}} USING (id)
    WHERE search_date IS NOT NULL
),
delays AS (
    SELECT table_name, date_diff('month', happened, (source_month || '-01')::DATE)::INT AS delay_months,
           count(*) AS row_count
    FROM dated
    GROUP BY ALL
)
SELECT *, sum(row_count) OVER (PARTITION BY table_name ORDER BY delay_months)
          / sum(row_count) OVER (PARTITION BY table_name) AS cumulative_share
FROM delays

WITH clocks AS (
    SELECT release_date, make_timestamp(epoch_us(arg_min(polled_at, poll_id))) AS clock FROM release_polls GROUP BY ALL
), named AS (
    SELECT *, if(regexp_full_match(path, '\d{4}-(0[1-9]|1[0-2])/[^/]+'), left(path, 7), NULL) AS source_month
    FROM release_files
)
SELECT file_id, release_date, path, source_month,
    CASE
        WHEN source_month IS NULL THEN NULL
        WHEN path LIKE '%stop-and-search%' THEN 'stop_and_search'
        WHEN path LIKE '%street%' THEN 'street'
        WHEN path LIKE '%outcomes%' THEN 'outcomes'
    END AS dataset,
    coalesce(source_month BETWEEN strftime(clock - INTERVAL 37 MONTH, '%Y-%m') AND strftime(clock, '%Y-%m'), false)
        AS in_window,
    in_window AND dataset IS NOT NULL AS to_load
FROM named LEFT JOIN clocks USING (release_date)

WITH windows AS (
    SELECT release_date, strftime(clock - to_months(age::INT), '%Y-%m') AS folder
    FROM (SELECT release_date, make_timestamp(epoch_us(arg_min(polled_at, poll_id))) AS clock FROM release_polls
        GROUP BY ALL),
        range(38) AS ages(age)
)
SELECT release_date, folder AS source_month, count(dataset) AS files
FROM {{file_manifest}} JOIN windows USING (release_date)
WHERE starts_with(path, folder || '/')
GROUP BY ALL

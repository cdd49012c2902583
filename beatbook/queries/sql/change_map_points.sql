SELECT * EXCLUDE (comparison_period, tenths), greatest(-1, least(1, crime_change_pct)) AS colour_value,
    printf('%s%d.%d%%', if(crime_change_pct < 0 AND tenths > 0, '-', ''), tenths // 10, tenths % 10) AS change_label
FROM (SELECT *, (round(abs(crime_change_pct) * 1e4)::BIGINT + 5) // 10 AS tenths FROM {{map_data}})

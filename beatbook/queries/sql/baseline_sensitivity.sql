WITH tried AS (
    SELECT *, ly_crimes >= min_baseline AS shown
    FROM (SELECT *, unnest([1, 5, 10, 20, 50, 100]) AS min_baseline FROM {{ytd_vs_prior_year}})
)
SELECT min_baseline, count(*) FILTER (shown) AS mapped,
       count(*) FILTER (shown AND crime_change_pct < 0) AS improved,
       count(*) FILTER (shown AND crime_change_pct > 0) AS worsened,
       count(*) FILTER (shown AND crime_change_pct > 1) AS off_scale,
       avg(abs(crime_change_pct)) FILTER (shown) AS mean_abs_change,
       sum(if(shown, cy_crimes, 0)) / nullif(sum(cy_crimes), 0) AS crime_share
FROM tried
GROUP BY min_baseline

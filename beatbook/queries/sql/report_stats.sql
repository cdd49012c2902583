SELECT comparison_period, count(*) AS mapped,
    count(*) FILTER (crime_change_pct < 0) AS improved, count(*) FILTER (crime_change_pct > 0) AS worsened
FROM {{map_data}}
GROUP BY ALL

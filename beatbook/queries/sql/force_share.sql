SELECT month, crimes AS total_crimes, falls_within, falls_within_crimes,
    falls_within_crimes / greatest(crimes, 1) AS crime_proportion, crime_type
FROM {{force_totals}} JOIN {{crimes_by_month_category}} USING (month, crime_type)

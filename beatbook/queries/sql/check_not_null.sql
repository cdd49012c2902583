SELECT id, 'crime_id' AS column_name, falls_within, source_month FROM raw_crimes WHERE crime_id IS NULL
UNION ALL SELECT id, 'lsoa_code', falls_within, source_month FROM raw_crimes WHERE lsoa_code IS NULL
UNION ALL SELECT id, 'longitude', falls_within, source_month FROM raw_crimes WHERE longitude IS NULL
UNION ALL SELECT id, 'latitude', falls_within, source_month FROM raw_crimes WHERE latitude IS NULL

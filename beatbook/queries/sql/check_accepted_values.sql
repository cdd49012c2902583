SELECT crime_type, count(*) AS n_records
FROM raw_crimes
-- The 14 published categories.
WHERE crime_type NOT IN (
    'Anti-social behaviour', 'Bicycle theft', 'Burglary', 'Criminal damage and arson', 'Drugs', 'Other crime',
    'Other theft', 'Possession of weapons', 'Public order', 'Robbery', 'Shoplifting', 'Theft from the person',
    'Vehicle crime', 'Violence and sexual offences'
)
GROUP BY ALL

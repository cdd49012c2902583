WITH spellings AS (
    SELECT left(word, letters) AS spelling, meaning
    FROM (VALUES ('true', true), ('yes', true), ('1', true), ('false', false), ('no', false), ('0', false))
        AS words(word, meaning),
        generate_series(1, length(word)) AS prefixes(letters)
    UNION VALUES ('on', true), ('of', false), ('off', false)
), timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:[0-5]\d)')
            THEN make_timestamp(epoch_us(try_cast(date AS TIMESTAMPTZ))) END AS utc
    FROM raw_stop_and_search
)
SELECT id, strptime(month, '%Y-%m')::DATE AS month, utc::DATE AS search_date, strftime(utc, '%H:%M:%S') AS search_time,
    type, operation.meaning AS part_of_policing_operation, longitude, latitude, gender, age_range,
    self_defined_ethnicity, officer_defined_ethnicity, legislation, object_of_search, outcome,
    linked.meaning AS outcome_linked_to_object_of_search, removal.meaning AS removal_of_more_than_outer_clothing
FROM timed
LEFT JOIN spellings AS operation ON operation.spelling = lower(trim(part_of_policing_operation, E' \t\r\n'))
LEFT JOIN spellings AS linked ON linked.spelling = lower(trim(outcome_linked_to_object_of_search, E' \t\r\n'))
LEFT JOIN spellings AS removal ON removal.spelling = lower(trim(removal_of_more_than_outer_clothing, E' \t\r\n'))

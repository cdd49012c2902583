SELECT dimension, group_value, count(*) AS searches, count(*) / (SELECT count(*) FROM raw_stop_and_search) AS share,
    avg(outcome_linked_to_object_of_search::INT) AS find_rate,
    avg(removal_of_more_than_outer_clothing::INT) AS removal_rate
FROM {{fct_stop_and_search}}
    UNPIVOT INCLUDE NULLS (group_value FOR dimension
        IN (gender, age_range, self_defined_ethnicity, officer_defined_ethnicity))
GROUP BY dimension, group_value

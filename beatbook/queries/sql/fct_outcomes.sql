SELECT * FROM {{stg_outcomes}}

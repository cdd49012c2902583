SELECT * FROM {{stg_stop_and_search}}

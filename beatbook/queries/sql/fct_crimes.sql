SELECT * EXCLUDE (context) FROM {{stg_crimes}}

SELECT * FROM {{ytd_vs_prior_year}} WHERE ly_crimes >= 20

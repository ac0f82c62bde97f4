SELECT * FROM {{refreshed_rows}}

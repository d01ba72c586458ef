SELECT * FROM stg_stocks

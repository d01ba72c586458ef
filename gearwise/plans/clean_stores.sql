SELECT * FROM stg_stores

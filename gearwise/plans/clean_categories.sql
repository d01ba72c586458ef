SELECT * FROM stg_categories

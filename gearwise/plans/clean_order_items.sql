SELECT * FROM stg_items

SELECT * FROM stg_brands

SELECT * FROM stg_staffs

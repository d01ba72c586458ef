SELECT customer_id, first_name, last_name, email, phone, city, state, street, zip_code
FROM stg_customers

SELECT order_id, customer_id, staff_id, store_id, order_status, order_date, required_date,
       shipped_date, extracted_at
FROM stg_orders

SELECT order_id, customer_id, order_status, order_date, required_date, shipped_date, store_id,
       staff_id, extracted_at
FROM cur_orders

SELECT order_id, 'customer' AS reference, customer_id AS value FROM cur_orders
WHERE NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.customer_id = cur_orders.customer_id)
UNION ALL
SELECT order_id, 'store', store_id FROM cur_orders
WHERE NOT EXISTS (SELECT 1 FROM stg_stores s WHERE s.store_id = cur_orders.store_id)
UNION ALL
SELECT order_id, 'staff', staff_id FROM cur_orders
WHERE NOT EXISTS (SELECT 1 FROM stg_staffs s WHERE s.staff_id = cur_orders.staff_id)

SELECT 'shop_brands' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) AS BIGINT) AS rows_written FROM shop_brands
UNION ALL SELECT 'shop_categories', count(*), count(category_id) FROM shop_categories
UNION ALL SELECT 'shop_stores', count(*), count(store_id) FROM shop_stores
UNION ALL SELECT 'shop_staffs', count(*), count(staff_id) FROM shop_staffs
UNION ALL SELECT 'shop_products', count(*), count(product_id) FROM shop_products
UNION ALL SELECT 'shop_stocks', count(*), count(*) FROM shop_stocks
UNION ALL SELECT 'shop_customers', count(*), count(customer_id) FROM shop_customers
UNION ALL SELECT 'shop_orders', count(*), count(order_id) FROM shop_orders
UNION ALL SELECT 'shop_order_items', count(*), count(item_id) FROM shop_order_items

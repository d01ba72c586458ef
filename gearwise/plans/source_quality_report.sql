, nn AS (
  SELECT 'shop_brands' AS table_name, 'brand_id' AS column_name, count_if(brand_id IS NULL) AS failures FROM stg_brands
  UNION ALL SELECT 'shop_brands', 'brand_name', count_if(brand_name IS NULL) FROM stg_brands
  UNION ALL SELECT 'shop_categories', 'category_id', count_if(category_id IS NULL) FROM stg_categories
  UNION ALL SELECT 'shop_categories', 'category_name', count_if(category_name IS NULL) FROM stg_categories
  UNION ALL SELECT 'shop_customers', 'customer_id', count_if(customer_id IS NULL) FROM stg_customers
  UNION ALL SELECT 'shop_customers', 'first_name', count_if(first_name IS NULL) FROM stg_customers
  UNION ALL SELECT 'shop_customers', 'last_name', count_if(last_name IS NULL) FROM stg_customers
  UNION ALL SELECT 'shop_products', 'product_id', count_if(product_id IS NULL) FROM stg_products
  UNION ALL SELECT 'shop_products', 'brand_id', count_if(brand_id IS NULL) FROM stg_products
  UNION ALL SELECT 'shop_products', 'category_id', count_if(category_id IS NULL) FROM stg_products
  UNION ALL SELECT 'shop_products', 'product_name', count_if(product_name IS NULL) FROM stg_products
  UNION ALL SELECT 'shop_products', 'list_price', count_if(list_price IS NULL) FROM stg_products
  UNION ALL SELECT 'shop_staffs', 'staff_id', count_if(staff_id IS NULL) FROM stg_staffs
  UNION ALL SELECT 'shop_staffs', 'store_id', count_if(store_id IS NULL) FROM stg_staffs
  UNION ALL SELECT 'shop_staffs', 'first_name', count_if(first_name IS NULL) FROM stg_staffs
  UNION ALL SELECT 'shop_staffs', 'last_name', count_if(last_name IS NULL) FROM stg_staffs
  UNION ALL SELECT 'shop_staffs', 'active', count_if(active IS NULL) FROM stg_staffs
  UNION ALL SELECT 'shop_stocks', 'store_id', count_if(store_id IS NULL) FROM stg_stocks
  UNION ALL SELECT 'shop_stocks', 'product_id', count_if(product_id IS NULL) FROM stg_stocks
  UNION ALL SELECT 'shop_stocks', 'quantity', count_if(quantity IS NULL) FROM stg_stocks
  UNION ALL SELECT 'shop_stores', 'store_id', count_if(store_id IS NULL) FROM stg_stores
  UNION ALL SELECT 'shop_stores', 'store_name', count_if(store_name IS NULL) FROM stg_stores
  UNION ALL SELECT 'shop_orders', 'order_id', count_if(order_id IS NULL) FROM stg_orders
  UNION ALL SELECT 'shop_orders', 'customer_id', count_if(customer_id IS NULL) FROM stg_orders
  UNION ALL SELECT 'shop_orders', 'staff_id', count_if(staff_id IS NULL) FROM stg_orders
  UNION ALL SELECT 'shop_orders', 'store_id', count_if(store_id IS NULL) FROM stg_orders
  UNION ALL SELECT 'shop_orders', 'order_status', count_if(order_status IS NULL) FROM stg_orders
  UNION ALL SELECT 'shop_orders', 'order_date', count_if(order_date IS NULL) FROM stg_orders
  UNION ALL SELECT 'shop_order_items', 'item_id', count_if(item_id IS NULL) FROM stg_items
  UNION ALL SELECT 'shop_order_items', 'order_id', count_if(order_id IS NULL) FROM stg_items
  UNION ALL SELECT 'shop_order_items', 'product_id', count_if(product_id IS NULL) FROM stg_items
  UNION ALL SELECT 'shop_order_items', 'discount', count_if(discount IS NULL) FROM stg_items
  UNION ALL SELECT 'shop_order_items', 'quantity', count_if(quantity IS NULL) FROM stg_items
  UNION ALL SELECT 'shop_order_items', 'list_price', count_if(list_price IS NULL) FROM stg_items),
uq AS (
  SELECT 'shop_brands' AS table_name, 'brand_id' AS column_name,
         (SELECT count(*) FROM (SELECT brand_id FROM stg_brands WHERE brand_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'shop_categories', 'category_id', (SELECT count(*) FROM (SELECT category_id FROM stg_categories WHERE category_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'shop_customers', 'customer_id', (SELECT count(*) FROM (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'shop_products', 'product_id', (SELECT count(*) FROM (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'shop_staffs', 'staff_id', (SELECT count(*) FROM (SELECT staff_id FROM stg_staffs WHERE staff_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'shop_stores', 'store_id', (SELECT count(*) FROM (SELECT store_id FROM stg_stores WHERE store_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'shop_orders', 'order_id', (SELECT count(*) FROM (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))),
allc AS (
  SELECT table_name, column_name, 'not_null' AS check_name, failures FROM nn
  UNION ALL SELECT table_name, column_name, 'unique', failures FROM uq)
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'error' END AS status
FROM allc

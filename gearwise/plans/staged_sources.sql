-- Staged sources, current orders and priced lines, as DuckDB views over the raw
-- extracts (shop_*). Query files continue this WITH list.
WITH
stg_brands AS (SELECT brand_id, brand_name FROM shop_brands),
stg_categories AS (
  SELECT category_id, category_name FROM shop_categories WHERE category_id IS NOT NULL),
stg_customers AS (
  SELECT customer_id, first_name, last_name, email, phone, city, state, street, zip_code
  FROM shop_customers WHERE customer_id IS NOT NULL),
stg_products AS (
  SELECT product_id, brand_id, category_id, product_name, model_year, list_price
  FROM shop_products WHERE product_id IS NOT NULL),
stg_staffs AS (
  SELECT staff_id, store_id,
         CASE WHEN regexp_full_match(manager_id, '[+-]?[0-9]+')
              THEN TRY_CAST(manager_id AS BIGINT) END AS manager_id,
         first_name, last_name, email, phone, CAST(active AS TINYINT) AS active
  FROM shop_staffs WHERE staff_id IS NOT NULL),
stg_stocks AS (SELECT store_id, product_id, quantity FROM shop_stocks),
stg_stores AS (
  SELECT store_id, store_name, city, state, street, zip_code, phone, email
  FROM shop_stores WHERE store_id IS NOT NULL),
stg_orders AS (
  SELECT order_id, customer_id, staff_id, store_id, CAST(order_status AS VARCHAR) AS order_status,
         order_date,
         CASE WHEN regexp_full_match(required_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(required_date AS DATE) END AS required_date,
         CASE WHEN regexp_full_match(shipped_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(shipped_date AS DATE) END AS shipped_date,
         extracted_at
  FROM shop_orders WHERE order_id IS NOT NULL),
stg_items AS (
  SELECT item_id, order_id, product_id, discount, quantity, list_price, extracted_at
  FROM shop_order_items WHERE item_id IS NOT NULL),
cur_orders AS (
  SELECT * FROM stg_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1),
priced AS (
  SELECT *, CAST(quantity AS DECIMAL(10,0)) * CAST(list_price AS DECIMAL(12,4)) AS gross,
         CAST(quantity AS DECIMAL(10,0)) * CAST(list_price AS DECIMAL(12,4))
           * CAST(discount AS DECIMAL(13,8)) AS disc
  FROM stg_items),
lines AS (SELECT *, gross - disc AS net FROM priced)

, cr_combos AS (
  SELECT year(o.order_date) AS yr, month(o.order_date) AS mo, o.store_id, c.category_id,
         c.category_name, p.product_id, o.order_id, l.net, l.quantity, l.list_price AS line_price,
         st.quantity AS stock_qty
  FROM stg_categories c
  LEFT JOIN stg_products p ON c.category_id = p.category_id
  LEFT JOIN lines l ON p.product_id = l.product_id
  LEFT JOIN cur_orders o ON l.order_id = o.order_id
  LEFT JOIN stg_stocks st ON p.product_id = st.product_id
  LEFT JOIN stg_stores s ON o.store_id = s.store_id)
SELECT yr, mo, CASE WHEN yr IS NOT NULL THEN printf('%04d-%02d', yr, mo) END AS year_month,
       store_id, category_id, any_value(category_name) AS category_name,
       coalesce(sum(net), 0) AS net_revenue, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT product_id) AS products_in_category,
       coalesce(sum(stock_qty), 0) AS total_category_stock,
       sum(quantity) AS total_units_sold, avg(line_price) AS avg_product_price
FROM cr_combos GROUP BY yr, mo, store_id, category_id

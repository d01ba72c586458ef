, pos AS (
  SELECT DISTINCT st.store_id, st.product_id, st.quantity
  FROM stg_stocks st
  JOIN stg_stores s ON s.store_id = st.store_id
  JOIN stg_products p ON p.product_id = st.product_id),
u AS (SELECT product_id, sum(quantity) AS U FROM lines GROUP BY product_id),
span AS (
  SELECT o.store_id, l.product_id,
         (year(max(o.order_date)) * 12 + month(max(o.order_date)))
         - (year(min(o.order_date)) * 12 + month(min(o.order_date))) AS m
  FROM lines l JOIN cur_orders o ON o.order_id = l.order_id
  GROUP BY o.store_id, l.product_id),
v AS (
  SELECT pos.store_id, pos.product_id, pos.quantity AS current_stock, u.U,
         CAST(u.U AS DOUBLE) / nullif(span.m, 0) AS vel
  FROM pos LEFT JOIN u ON u.product_id = pos.product_id
  LEFT JOIN span ON span.store_id = pos.store_id AND span.product_id = pos.product_id),
c AS (
  SELECT store_id, product_id, current_stock, coalesce(vel, 0.0) AS monthly_sales_velocity,
         CASE WHEN U > 0 THEN current_stock / vel ELSE 999.0 END AS months_of_stock_coverage
  FROM v)
SELECT c.*,
       CASE WHEN current_stock = 0 THEN 'Out of Stock' WHEN current_stock <= 2 THEN 'Critical Stock'
            WHEN months_of_stock_coverage < 1 THEN 'Low Stock'
            WHEN months_of_stock_coverage > 6 THEN 'Overstocked' ELSE 'Optimal Stock' END
         AS stock_optimization_status,
       CASE WHEN current_stock = 0 THEN 'Urgent Restock' WHEN current_stock <= 2 THEN 'Restock Soon'
            WHEN months_of_stock_coverage < 1 THEN 'Increase Stock'
            WHEN months_of_stock_coverage > 6 THEN 'Reduce Stock'
            ELSE 'Maintain Current Level' END AS recommendation
FROM c

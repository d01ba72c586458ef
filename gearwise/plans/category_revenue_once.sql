, cr AS (
  SELECT year(o.order_date) AS yr, month(o.order_date) AS mo, o.store_id, c.category_id,
         c.category_name, p.product_id, o.order_id, l.net
  FROM stg_categories c
  LEFT JOIN stg_products p ON c.category_id = p.category_id
  LEFT JOIN lines l ON p.product_id = l.product_id
  LEFT JOIN cur_orders o ON l.order_id = o.order_id),
g AS (
  SELECT yr, mo, store_id, category_id, any_value(category_name) AS category_name,
         coalesce(sum(net), 0) AS net_revenue, count(DISTINCT order_id) AS total_orders,
         count(DISTINCT product_id) AS products_in_category
  FROM cr GROUP BY yr, mo, store_id, category_id),
st AS (
  SELECT d.yr, d.mo, d.store_id, d.category_id, sum(s.q) AS stock
  FROM (SELECT DISTINCT yr, mo, store_id, category_id, product_id FROM cr) d
  LEFT JOIN (SELECT store_id, product_id, sum(quantity) AS q FROM stg_stocks GROUP BY ALL) s
    ON s.store_id = d.store_id AND s.product_id = d.product_id
  GROUP BY d.yr, d.mo, d.store_id, d.category_id),
j AS (
  SELECT g.*, CASE WHEN g.yr IS NOT NULL THEN printf('%04d-%02d', g.yr, g.mo) END AS year_month,
         st.stock
  FROM g LEFT JOIN st ON st.yr IS NOT DISTINCT FROM g.yr AND st.mo IS NOT DISTINCT FROM g.mo
    AND st.store_id IS NOT DISTINCT FROM g.store_id AND st.category_id = g.category_id)
SELECT year_month, store_id, category_id, category_name, CAST(net_revenue AS DOUBLE) AS net_revenue,
       CAST(total_orders AS BIGINT) AS total_orders,
       CAST(products_in_category AS BIGINT) AS products_in_category,
       CAST(coalesce(stock, 0) AS BIGINT) AS total_category_stock,
       CAST(dense_rank() OVER (PARTITION BY year_month ORDER BY net_revenue DESC) AS INTEGER)
         AS revenue_rank,
       CAST(net_revenue AS DOUBLE)
         / nullif(CAST(sum(net_revenue) OVER (PARTITION BY year_month) AS DOUBLE), 0) * 100
         AS revenue_contribution_pct
FROM j

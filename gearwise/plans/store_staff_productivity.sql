, m AS (
  SELECT o.store_id, strftime(o.order_date, '%Y-%m') AS year_month,
         count(DISTINCT o.order_id) AS orders, coalesce(CAST(sum(l.net) AS DOUBLE), 0.0) AS net_revenue
  FROM cur_orders o LEFT JOIN lines l ON l.order_id = o.order_id
  GROUP BY 1, 2),
a AS (SELECT store_id, count(*) AS active_staff FROM stg_staffs WHERE active = 1 GROUP BY store_id)
SELECT m.store_id, m.year_month, CAST(m.orders AS BIGINT) AS orders, m.net_revenue,
       CAST(coalesce(a.active_staff, 0) AS BIGINT) AS active_staff,
       m.net_revenue / nullif(coalesce(a.active_staff, 0), 0) AS revenue_per_active_staff,
       CAST(m.orders AS DOUBLE) / nullif(coalesce(a.active_staff, 0), 0) AS orders_per_active_staff
FROM m LEFT JOIN a ON a.store_id = m.store_id

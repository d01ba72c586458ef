, g AS (
  SELECT year(o.order_date) AS yr, month(o.order_date) AS mo, c.category_name, b.brand_name,
         CASE WHEN p.list_price >= 5000 THEN 'Premium' WHEN p.list_price >= 2000 THEN 'High-End'
              WHEN p.list_price >= 1000 THEN 'Mid-Range' WHEN p.list_price >= 500 THEN 'Entry-Level'
              ELSE 'Budget' END AS price_tier,
         sum(l.net) AS net_revenue, count(DISTINCT o.order_id) AS total_orders
  FROM lines l
  JOIN cur_orders o ON o.order_id = l.order_id
  JOIN stg_products p ON p.product_id = l.product_id
  LEFT JOIN stg_brands b ON b.brand_id = p.brand_id
  LEFT JOIN stg_categories c ON c.category_id = p.category_id
  GROUP BY ALL),
w AS (
  SELECT *,
    sum(net_revenue) OVER (PARTITION BY category_name, price_tier, brand_name, yr
                           ORDER BY mo, brand_name NULLS FIRST
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS revenue_ytd,
    lag(net_revenue) OVER s AS prev,
    CAST(sum(net_revenue) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DOUBLE)
      / count(net_revenue) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS rolling
  FROM g
  WINDOW s AS (PARTITION BY category_name, price_tier, brand_name ORDER BY yr, mo, brand_name NULLS FIRST)),
w2 AS (
  SELECT *, lag(rolling) OVER (PARTITION BY category_name, price_tier, brand_name
                               ORDER BY yr, mo, brand_name NULLS FIRST) AS prev_rolling
  FROM w)
SELECT printf('%04d-%02d', yr, mo) AS year_month, category_name, brand_name, price_tier,
       CAST(net_revenue AS DOUBLE) AS net_revenue,
       CAST(total_orders AS BIGINT) AS total_orders, CAST(revenue_ytd AS DOUBLE) AS revenue_ytd,
       CAST(net_revenue - prev AS DOUBLE) AS revenue_growth_abs,
       round_even(CAST(net_revenue - prev AS DOUBLE) / nullif(CAST(prev AS DOUBLE), 0) * 100 * 100, 0) / 100
         AS revenue_growth_pct,
       rolling AS revenue_12m_rolling_avg,
       round_even((rolling - prev_rolling) / nullif(prev_rolling, 0) * 100 * 100, 0) / 100
         AS growth_contribution_12m_pct
FROM w2

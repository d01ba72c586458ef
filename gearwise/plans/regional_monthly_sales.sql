-- uses: fct_sales, dim_stores
SELECT f.order_year_month, d.region, d.store_type,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT f.customer_id) AS BIGINT) AS customers,
       sum(f.net_amount) AS net_revenue, sum(f.gross_amount) AS gross_revenue
FROM fct_sales f JOIN dim_stores d ON d.store_id = f.store_id
GROUP BY ALL

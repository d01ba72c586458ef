-- uses: fct_sales, customer_orders, product_performance, store_performance, monthly_store_trends, order_fulfillment, staff_performance, rpt_sales_summary, rpt_category_growth
SELECT 'fct_sales' AS output_name, CAST(sum(net_amount) AS DOUBLE) AS total_net_revenue FROM fct_sales
UNION ALL SELECT 'customer_orders', sum(total_amount) FROM customer_orders
UNION ALL SELECT 'product_performance', sum(total_revenue) FROM product_performance
UNION ALL SELECT 'store_performance', sum(total_revenue) FROM store_performance
UNION ALL SELECT 'monthly_store_trends', sum(total_revenue) FROM monthly_store_trends
UNION ALL SELECT 'order_fulfillment', sum(order_total) FROM order_fulfillment
UNION ALL SELECT 'staff_performance', sum(total_sales_revenue) FROM staff_performance
UNION ALL SELECT 'rpt_sales_summary', sum(net_revenue) FROM rpt_sales_summary
UNION ALL SELECT 'rpt_category_growth', sum(net_revenue) FROM rpt_category_growth

-- uses: rpt_sales_summary
SELECT year_month, city, state, brand_name, category_name, price_tier, net_revenue
FROM rpt_sales_summary WHERE net_revenue > 100000000

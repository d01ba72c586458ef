-- uses: rpt_category_growth
SELECT year_month, category_name, brand_name, price_tier, net_revenue, revenue_ytd,
       revenue_12m_rolling_avg
FROM rpt_category_growth
WHERE net_revenue < 0 OR revenue_ytd < 0 OR revenue_12m_rolling_avg < 0

-- uses: category_revenue
SELECT year_month, store_id, category_id, category_name, net_revenue, revenue_rank
FROM category_revenue WHERE revenue_rank <= 3

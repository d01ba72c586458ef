-- uses: stock_positions
SELECT p.store_id, s.store_name, p.product_id, pr.product_name, b.brand_name, c.category_name,
       p.current_stock, p.current_stock * pr.list_price AS stock_value,
       p.months_of_stock_coverage, p.stock_optimization_status,
       CASE WHEN p.current_stock = 0 THEN 'Lost Sales'
            WHEN p.months_of_stock_coverage < 1 THEN 'Stockout Risk'
            WHEN p.months_of_stock_coverage > 6 THEN 'Capital Tied Up'
            ELSE 'Revenue Optimized' END AS revenue_impact
FROM stock_positions p
JOIN stg_stores s ON s.store_id = p.store_id
JOIN stg_products pr ON pr.product_id = p.product_id
LEFT JOIN stg_brands b ON b.brand_id = pr.brand_id
LEFT JOIN stg_categories c ON c.category_id = pr.category_id

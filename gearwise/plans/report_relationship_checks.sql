-- uses: rpt_category_growth, rpt_sales_summary, rpt_inventory_status, dim_products, dim_stores
, c AS (
  SELECT 'growth_category' AS check_name,
         (SELECT count(*) FROM rpt_category_growth g
          WHERE NOT EXISTS (SELECT 1 FROM dim_products d WHERE d.category_name = g.category_name))
           AS failures
  UNION ALL SELECT 'summary_category_brand',
         (SELECT count(*) FROM rpt_sales_summary r
          WHERE NOT EXISTS (SELECT 1 FROM dim_products d
                            WHERE d.category_name = r.category_name AND d.brand_name = r.brand_name))
  UNION ALL SELECT 'inventory_product',
         (SELECT count(*) FROM rpt_inventory_status i
          WHERE NOT EXISTS (SELECT 1 FROM dim_products d WHERE d.product_name = i.product_name))
  UNION ALL SELECT 'inventory_store',
         (SELECT count(*) FROM rpt_inventory_status i
          WHERE NOT EXISTS (SELECT 1 FROM dim_stores d WHERE d.store_name = i.store_name)))
SELECT check_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'error' END AS status
FROM c

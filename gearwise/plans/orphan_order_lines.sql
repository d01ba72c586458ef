, f AS (
  SELECT l.item_id, l.order_id, l.product_id,
         l.order_id NOT IN (SELECT order_id FROM stg_orders) AS no_order,
         l.product_id NOT IN (SELECT product_id FROM stg_products) AS no_product
  FROM stg_items l)
SELECT item_id, order_id, product_id,
       CASE WHEN no_order AND no_product THEN 'order and product' WHEN no_order THEN 'order'
            ELSE 'product' END AS missing
FROM f WHERE no_order OR no_product

SELECT order_id, item_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (product_id, quantity, list_price, discount)) AS BIGINT) AS n_contents
FROM stg_items GROUP BY order_id, item_id HAVING count(*) > 1

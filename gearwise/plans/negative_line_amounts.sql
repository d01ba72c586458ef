SELECT item_id, order_id, product_id, quantity, list_price, discount, CAST(net AS DOUBLE) AS net_amount
FROM lines WHERE gross < 0 OR net < 0

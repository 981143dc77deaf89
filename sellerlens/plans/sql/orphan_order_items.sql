-- Item rows naming an order that does not exist.
SELECT DISTINCT order_id, order_item_id, seller_id FROM order_items
WHERE order_id NOT IN (SELECT order_id FROM market_orders)

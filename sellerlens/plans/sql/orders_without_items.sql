-- Orders that no item row names.
SELECT DISTINCT order_id, order_status FROM market_orders
WHERE order_id NOT IN (SELECT order_id FROM order_items)

-- Orders per purchase month and number of distinct items.
WITH o AS (SELECT DISTINCT order_id, strftime(order_purchase_timestamp, '%Y%m') AS refym FROM market_orders),
n AS (SELECT order_id, count(DISTINCT order_item_id) AS k FROM order_items GROUP BY 1)
SELECT o.refym, CAST(coalesce(n.k, 0) AS INTEGER) AS basket_size, count(*) AS orders
FROM o LEFT JOIN n ON n.order_id = o.order_id
GROUP BY ALL

-- Orders per weekday (1 Monday) and hour of purchase.
WITH o AS (SELECT DISTINCT order_id, order_purchase_timestamp FROM market_orders)
SELECT CAST(isodow(order_purchase_timestamp) AS INTEGER) AS weekday, CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour,
       count(*) AS orders
FROM o GROUP BY ALL

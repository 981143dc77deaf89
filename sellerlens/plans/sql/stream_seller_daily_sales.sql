-- Items and revenue per seller and purchase day, kept by the item stream.
WITH i AS (SELECT DISTINCT * FROM order_items),
o AS (SELECT DISTINCT order_id, CAST(order_purchase_timestamp AS DATE) AS day FROM market_orders)
SELECT i.seller_id, o.day, count(*) AS items, sum(i.price) AS revenue
FROM i JOIN o ON o.order_id = i.order_id
GROUP BY ALL

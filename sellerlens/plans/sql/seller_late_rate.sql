-- Share of delivered orders arriving after the estimate per seller and month.
WITH od AS (SELECT DISTINCT * FROM market_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
s AS (SELECT DISTINCT order_id, seller_id FROM order_items)
SELECT s.seller_id, strftime(od.order_purchase_timestamp, '%Y%m') AS refym, count(*) AS orders,
       count(*) FILTER (WHERE CAST(od.order_delivered_customer_date AS DATE) > CAST(od.order_estimated_delivery_date AS DATE)) AS late_orders,
       CAST(count(*) FILTER (WHERE CAST(od.order_delivered_customer_date AS DATE) > CAST(od.order_estimated_delivery_date AS DATE)) AS DOUBLE) / count(*) AS late_rate
FROM od JOIN s ON s.order_id = od.order_id
GROUP BY ALL

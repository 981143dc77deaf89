-- How well promised dates held per buyer state and purchase month.
WITH od AS (SELECT DISTINCT * FROM market_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
cs AS (SELECT DISTINCT customer_id, customer_state FROM customers)
SELECT cs.customer_state, strftime(od.order_purchase_timestamp, '%Y%m') AS refym, count(*) AS orders,
       avg(CAST(CAST(od.order_delivered_customer_date AS DATE) - CAST(od.order_estimated_delivery_date AS DATE) AS INTEGER)) AS mean_error,
       avg(CAST(CAST(CAST(od.order_delivered_customer_date AS DATE) - CAST(od.order_estimated_delivery_date AS DATE) AS INTEGER) > 0 AS DOUBLE)) AS late_share,
       avg(CAST(CAST(od.order_estimated_delivery_date AS DATE) - CAST(od.order_purchase_timestamp AS DATE) AS INTEGER)) AS promised_days
FROM od JOIN cs ON cs.customer_id = od.customer_id
GROUP BY ALL

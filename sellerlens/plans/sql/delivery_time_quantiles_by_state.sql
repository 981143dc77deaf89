-- Exact median and 90th percentile of customer wait per buyer state.
WITH od AS (SELECT DISTINCT * FROM market_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
cs AS (SELECT DISTINCT customer_id, customer_state FROM customers)
SELECT cs.customer_state, count(*) AS orders,
       CAST(quantile_disc(CAST(CAST(od.order_delivered_customer_date AS DATE) - CAST(od.order_purchase_timestamp AS DATE) AS INTEGER), 0.5) AS INTEGER) AS p50,
       CAST(quantile_disc(CAST(CAST(od.order_delivered_customer_date AS DATE) - CAST(od.order_purchase_timestamp AS DATE) AS INTEGER), 0.9) AS INTEGER) AS p90
FROM od JOIN cs ON cs.customer_id = od.customer_id
GROUP BY cs.customer_state

-- Undelivered open orders per seller as of 2018-09-03 by age bucket.
WITH o AS (
    SELECT DISTINCT order_id, CAST(DATE '2018-09-03' - CAST(order_purchase_timestamp AS DATE) AS INTEGER) AS age
    FROM market_orders
    WHERE order_purchase_timestamp < TIMESTAMP '2018-09-04'
      AND order_status NOT IN ('canceled', 'unavailable')
      AND (order_delivered_customer_date IS NULL OR order_delivered_customer_date >= TIMESTAMP '2018-09-04')
),
s AS (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL)
SELECT s.seller_id,
       CASE WHEN age <= 7 THEN '0-7' WHEN age <= 14 THEN '8-14' WHEN age <= 30 THEN '15-30' ELSE '31+' END AS bucket,
       count(*) AS orders
FROM o JOIN s ON s.order_id = o.order_id
GROUP BY ALL

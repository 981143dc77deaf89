-- Recency, frequency and monetary value per person as of 2018-09-03.
WITH o AS (
    SELECT DISTINCT o.order_id, c.customer_unique_id, o.order_purchase_timestamp
    FROM market_orders o JOIN customers c ON c.customer_id = o.customer_id
    WHERE o.order_purchase_timestamp < TIMESTAMP '2018-09-04' AND o.order_status NOT IN ('canceled', 'unavailable')
),
i AS (SELECT DISTINCT * FROM order_items),
m AS (SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS amount FROM i GROUP BY 1)
SELECT o.customer_unique_id,
       CAST(DATE '2018-09-03' - max(CAST(o.order_purchase_timestamp AS DATE)) AS INTEGER) AS recency_days,
       count(DISTINCT o.order_id) AS frequency,
       coalesce(sum(m.amount), 0) AS monetary
FROM o LEFT JOIN m ON m.order_id = o.order_id
GROUP BY 1

-- Late or overdue handovers and deliveries as of 2018-09-03.
WITH o AS (
    SELECT DISTINCT order_id, order_status, order_purchase_timestamp, order_estimated_delivery_date,
           CASE WHEN order_delivered_carrier_date < TIMESTAMP '2018-09-04' THEN order_delivered_carrier_date END AS carrier,
           CASE WHEN order_delivered_customer_date < TIMESTAMP '2018-09-04' THEN order_delivered_customer_date END AS delivered
    FROM market_orders
    WHERE order_purchase_timestamp < TIMESTAMP '2018-09-04'
      AND order_status NOT IN ('canceled', 'unavailable')
),
i AS (SELECT DISTINCT * FROM order_items),
l AS (SELECT o.*, i.seller_id, i.shipping_limit_date FROM o LEFT JOIN i ON i.order_id = o.order_id),
r AS (
    SELECT order_id, seller_id, 'late_handover' AS reason,
           CAST(CAST(carrier AS DATE) - CAST(shipping_limit_date AS DATE) AS INTEGER) AS d
    FROM l WHERE carrier IS NOT NULL
    UNION ALL
    SELECT order_id, seller_id, 'handover_overdue',
           CAST(DATE '2018-09-03' - CAST(shipping_limit_date AS DATE) AS INTEGER)
    FROM l WHERE carrier IS NULL AND delivered IS NULL
    UNION ALL
    SELECT order_id, seller_id, 'late_delivery',
           CAST(CAST(delivered AS DATE) - CAST(order_estimated_delivery_date AS DATE) AS INTEGER)
    FROM l WHERE delivered IS NOT NULL
    UNION ALL
    SELECT order_id, seller_id, 'delivery_overdue',
           CAST(DATE '2018-09-03' - CAST(order_estimated_delivery_date AS DATE) AS INTEGER)
    FROM l WHERE delivered IS NULL
)
SELECT order_id, seller_id, reason, max(d) AS days_late
FROM r WHERE d > 0
GROUP BY order_id, seller_id, reason

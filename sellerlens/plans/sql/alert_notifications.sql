-- Delivery alerts that one day has and the day before or after has not, for the runs of a week.
WITH days AS (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2018-08-27', DATE '2018-09-03', INTERVAL 1 DAY) t(d)),
o AS (
    SELECT DISTINCT days.d AS day, order_id, order_status, order_purchase_timestamp, order_estimated_delivery_date,
           CASE WHEN order_delivered_carrier_date < days.d + 1 THEN order_delivered_carrier_date END AS carrier,
           CASE WHEN order_delivered_customer_date < days.d + 1 THEN order_delivered_customer_date END AS delivered
    FROM market_orders CROSS JOIN days
    WHERE order_purchase_timestamp < days.d + 1
      AND order_status NOT IN ('canceled', 'unavailable')
),
i AS (SELECT DISTINCT * FROM order_items),
l AS (SELECT o.*, i.seller_id, i.shipping_limit_date FROM o LEFT JOIN i ON i.order_id = o.order_id),
r AS (
    SELECT day, order_id, seller_id, 'late_handover' AS reason,
           CAST(CAST(carrier AS DATE) - CAST(shipping_limit_date AS DATE) AS INTEGER) AS d
    FROM l WHERE carrier IS NOT NULL
    UNION ALL
    SELECT day, order_id, seller_id, 'handover_overdue',
           CAST(day - CAST(shipping_limit_date AS DATE) AS INTEGER)
    FROM l WHERE carrier IS NULL AND delivered IS NULL
    UNION ALL
    SELECT day, order_id, seller_id, 'late_delivery',
           CAST(CAST(delivered AS DATE) - CAST(order_estimated_delivery_date AS DATE) AS INTEGER)
    FROM l WHERE delivered IS NOT NULL
    UNION ALL
    SELECT day, order_id, seller_id, 'delivery_overdue',
           CAST(day - CAST(order_estimated_delivery_date AS DATE) AS INTEGER)
    FROM l WHERE delivered IS NULL
),
a AS (
    SELECT day, order_id, seller_id, reason, CAST(max(d) AS INTEGER) AS days_late
    FROM r WHERE d > 0 GROUP BY ALL
)
SELECT day AS as_of, order_id, seller_id, reason, 'raised' AS event, days_late
FROM a WHERE day > DATE '2018-08-27' AND NOT EXISTS (
    SELECT 1 FROM a b WHERE b.day = a.day - 1 AND b.order_id = a.order_id AND b.reason = a.reason
        AND b.seller_id IS NOT DISTINCT FROM a.seller_id)
UNION ALL
SELECT day + 1, order_id, seller_id, reason, 'cleared', days_late
FROM a WHERE day < DATE '2018-09-03' AND NOT EXISTS (
    SELECT 1 FROM a b WHERE b.day = a.day + 1 AND b.order_id = a.order_id AND b.reason = a.reason
        AND b.seller_id IS NOT DISTINCT FROM a.seller_id)

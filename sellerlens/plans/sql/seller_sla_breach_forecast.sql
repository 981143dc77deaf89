-- Late handovers to expect of each seller in the week after 2018-09-03, from its own past.
WITH o AS (
    SELECT DISTINCT order_id, CAST(order_purchase_timestamp AS DATE) AS bought,
           coalesce(CASE WHEN order_delivered_carrier_date < TIMESTAMP '2018-09-04' THEN order_delivered_carrier_date END,
                    CASE WHEN order_delivered_customer_date < TIMESTAMP '2018-09-04' THEN order_delivered_customer_date END) AS done
    FROM market_orders
    WHERE order_purchase_timestamp < TIMESTAMP '2018-09-04' AND order_status NOT IN ('canceled', 'unavailable')
),
h AS (
    SELECT order_id, seller_id, min(bought) AS bought, CAST(min(done) AS DATE) AS done, CAST(min(shipping_limit_date) AS DATE) AS deadline
    FROM o JOIN order_items USING (order_id) GROUP BY order_id, seller_id
),
p AS (SELECT *, done IS NULL OR done > deadline AS late FROM h WHERE deadline <= DATE '2018-09-03'),
s AS (SELECT CAST(s AS INTEGER) AS s FROM generate_series(1, 7) t(s)),
waiting AS (
    SELECT s, seller_id, late FROM p CROSS JOIN s
    WHERE bought <= deadline - s AND (done IS NULL OR done > deadline - s)
),
own AS (SELECT s, seller_id, avg(CAST(late AS INTEGER)) AS share FROM waiting GROUP BY s, seller_id),
every_seller AS (SELECT s, avg(CAST(late AS INTEGER)) AS share FROM waiting GROUP BY s),
due AS (SELECT seller_id, deadline - DATE '2018-09-03' AS s FROM h WHERE done IS NULL AND deadline - DATE '2018-09-03' BETWEEN 1 AND 7),
expected AS (
    SELECT seller_id, count(*) AS due, sum(coalesce(own.share, every_seller.share, 0)) AS late
    FROM due LEFT JOIN own USING (seller_id, s) LEFT JOIN every_seller USING (s) GROUP BY seller_id
),
past AS (SELECT seller_id, count(*) AS past, count(*) FILTER (late) AS past_late FROM p GROUP BY seller_id)
SELECT seller_id, coalesce(past, 0) AS past, coalesce(past_late, 0) AS past_late, coalesce(due, 0) AS due, coalesce(late, 0.0) AS expected_late
FROM (SELECT DISTINCT seller_id FROM h) LEFT JOIN past USING (seller_id) LEFT JOIN expected USING (seller_id)

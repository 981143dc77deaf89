-- The sales fact of each single day from 2016-09-04 to 2018-10-31, with equal neighbouring days put together.
WITH o AS (
    SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, CAST(order_approved_at AS DATE) AS approved,
           CAST(order_delivered_carrier_date AS DATE) AS shipped, CAST(order_delivered_customer_date AS DATE) AS delivered
    FROM market_orders
),
days AS (SELECT CAST(d AS DATE) AS d FROM generate_series(TIMESTAMP '2016-09-04', TIMESTAMP '2018-10-31', INTERVAL 1 DAY) t(d)),
known AS (
    SELECT d, order_id, customer_id, order_purchase_timestamp,
           order_purchase_timestamp >= date_trunc('month', d) - INTERVAL 1 MONTH AS is_open,
           CASE WHEN NOT coalesce(greatest(approved, shipped, delivered) > d, false) THEN order_status
                WHEN delivered <= d THEN 'delivered' WHEN shipped <= d THEN 'shipped' WHEN approved <= d THEN 'approved' ELSE 'created' END AS order_status
    FROM o JOIN days ON CAST(order_purchase_timestamp AS DATE) <= d
),
lines AS (
    SELECT k.*, i.order_item_id, i.product_id, i.seller_id,
           CASE WHEN is_open THEN coalesce(price, 0) ELSE price END AS price,
           CASE WHEN is_open THEN coalesce(freight_value, 0) ELSE freight_value END AS freight_value
    FROM known k LEFT JOIN (SELECT DISTINCT * FROM order_items) i USING (order_id) WHERE is_open OR order_status = 'delivered'
),
numbered AS (
    SELECT * EXCLUDE (is_open), d - CAST(row_number() OVER (
        PARTITION BY order_id, order_item_id, product_id, seller_id, order_status, price, freight_value ORDER BY d) AS INTEGER) AS run
    FROM lines
),
runs AS (SELECT * EXCLUDE (d, run), min(d) AS valid_from, max(d) AS valid_to FROM numbered GROUP BY order_id, customer_id, order_purchase_timestamp, order_status, order_item_id, product_id, seller_id, price, freight_value, run)
SELECT order_id, r.customer_id, order_status, order_purchase_timestamp,
       strftime(order_purchase_timestamp, '%Y') AS pur_year, strftime(order_purchase_timestamp, '%m') AS pur_month,
       strftime(order_purchase_timestamp, '%d') AS pur_day, strftime(order_purchase_timestamp, '%H:%M:%S') AS pur_time,
       strftime(order_purchase_timestamp, '%Y%m') AS refym, order_item_id, r.product_id, r.seller_id, price, freight_value,
       seller_city, seller_state, p.product_category_name, product_category_name_english, customer_unique_id,
       price + freight_value AS price2, valid_from, valid_to
FROM runs r
LEFT JOIN sellers s ON s.seller_id = r.seller_id
LEFT JOIN products p ON p.product_id = r.product_id
LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
LEFT JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM customers) c ON c.customer_id = r.customer_id

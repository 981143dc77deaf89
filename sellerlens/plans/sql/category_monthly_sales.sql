-- Orders, items, persons, revenue and freight per month and category.
WITH o AS (
    SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp,
           order_purchase_timestamp >= TIMESTAMP '2018-08-01' AS is_open
    FROM market_orders
    WHERE (order_status = 'delivered' AND order_purchase_timestamp < TIMESTAMP '2018-08-01')
       OR (order_purchase_timestamp >= TIMESTAMP '2018-08-01'
           AND order_purchase_timestamp < TIMESTAMP '2018-09-04')
),
i AS (SELECT DISTINCT * FROM order_items),
c AS (SELECT DISTINCT customer_id, customer_unique_id FROM customers),
p AS (
    SELECT p.product_id, p.product_category_name, t.product_category_name_english
    FROM products p
    LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
),
f AS (
    SELECT o.*, i.order_item_id, i.product_id, i.seller_id,
           CASE WHEN o.is_open THEN coalesce(i.price, 0) ELSE i.price END AS price,
           CASE WHEN o.is_open THEN coalesce(i.freight_value, 0) ELSE i.freight_value END AS freight_value
    FROM o LEFT JOIN i ON i.order_id = o.order_id
),
sales_fact AS (
SELECT f.order_id, f.customer_id, f.order_status, f.order_purchase_timestamp,
       strftime(f.order_purchase_timestamp, '%Y') AS pur_year,
       strftime(f.order_purchase_timestamp, '%m') AS pur_month,
       strftime(f.order_purchase_timestamp, '%d') AS pur_day,
       strftime(f.order_purchase_timestamp, '%H:%M:%S') AS pur_time,
       strftime(f.order_purchase_timestamp, '%Y%m') AS refym,
       f.order_item_id, f.product_id, f.seller_id, f.price, f.freight_value,
       s.seller_city, s.seller_state,
       p.product_category_name, p.product_category_name_english,
       c.customer_unique_id,
       f.price + f.freight_value AS price2
FROM f
LEFT JOIN sellers s ON s.seller_id = f.seller_id
LEFT JOIN p ON p.product_id = f.product_id
LEFT JOIN c ON c.customer_id = f.customer_id
)
SELECT refym, product_category_name, count(DISTINCT order_id) AS orders, count(*) AS items,
       count(DISTINCT customer_unique_id) AS persons, sum(price) AS revenue, sum(freight_value) AS freight
FROM sales_fact WHERE order_item_id IS NOT NULL GROUP BY ALL

-- Delivery fact per item of delivered orders, with lead times and distance.
WITH g AS (
    SELECT * FROM geolocation
    WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_city IS NOT NULL
),
counts AS (
    SELECT geolocation_zip_code_prefix, geolocation_city, count(*) AS n FROM g GROUP BY ALL
),
chosen AS (
    SELECT geolocation_zip_code_prefix, geolocation_city
    FROM counts
    QUALIFY row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY n DESC, geolocation_city) = 1
),
zip_centroids AS (
    SELECT g.geolocation_zip_code_prefix, g.geolocation_city,
           avg(g.geolocation_lat) AS geolocation_lat, avg(g.geolocation_lng) AS geolocation_lng
    FROM g JOIN chosen c USING (geolocation_zip_code_prefix, geolocation_city)
    GROUP BY ALL
),
o AS (SELECT DISTINCT * FROM market_orders WHERE order_status = 'delivered'),
i AS (SELECT DISTINCT * FROM order_items),
c AS (SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix FROM customers),
p AS (
    SELECT p.product_id, p.product_category_name, t.product_category_name_english
    FROM products p
    LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
),
delivery_fact AS (
SELECT o.order_id, o.customer_id,
       strftime(o.order_purchase_timestamp, '%Y') AS pur_year,
       strftime(o.order_purchase_timestamp, '%Y%m') AS refym,
       CAST(o.order_purchase_timestamp AS DATE) AS order_purchase_timestamp,
       CAST(o.order_approved_at AS DATE) AS order_approved_at,
       CAST(o.order_delivered_carrier_date AS DATE) AS order_delivered_carrier_date,
       CAST(o.order_delivered_customer_date AS DATE) AS order_delivered_customer_date,
       CAST(o.order_estimated_delivery_date AS DATE) AS order_estimated_delivery_date,
       CAST(i.shipping_limit_date AS DATE) AS shipping_limit_date,
       CAST(CAST(o.order_delivered_carrier_date AS DATE) - CAST(o.order_approved_at AS DATE) AS INTEGER) AS carrier_dif,
       CAST(CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_estimated_delivery_date AS DATE) AS INTEGER) AS estimate_dif,
       CAST(CAST(o.order_delivered_carrier_date AS DATE) - CAST(i.shipping_limit_date AS DATE) AS INTEGER) AS reliabl_dif,
       CAST(CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_purchase_timestamp AS DATE) AS INTEGER) AS dlv_time,
       i.product_id, i.seller_id, i.price, i.freight_value,
       s.seller_city, s.seller_state, s.seller_zip_code_prefix,
       p.product_category_name, p.product_category_name_english,
       c.customer_unique_id, c.customer_zip_code_prefix,
       i.price + i.freight_value AS price2,
       cz.geolocation_lat AS cust_lat, cz.geolocation_lng AS cust_lng,
       sz.geolocation_lat AS seller_lat, sz.geolocation_lng AS seller_lng,
       2 * 6371.0088 * asin(sqrt(CASE WHEN pow(sin(radians(cz.geolocation_lat - sz.geolocation_lat) / 2), 2)
           + cos(radians(sz.geolocation_lat)) * cos(radians(cz.geolocation_lat)) * pow(sin(radians(cz.geolocation_lng - sz.geolocation_lng) / 2), 2) > 1 THEN 1.0 ELSE
           pow(sin(radians(cz.geolocation_lat - sz.geolocation_lat) / 2), 2)
           + cos(radians(sz.geolocation_lat)) * cos(radians(cz.geolocation_lat)) * pow(sin(radians(cz.geolocation_lng - sz.geolocation_lng) / 2), 2) END)) AS dlv_km
FROM o
LEFT JOIN i ON i.order_id = o.order_id
LEFT JOIN sellers s ON s.seller_id = i.seller_id
LEFT JOIN p ON p.product_id = i.product_id
LEFT JOIN c ON c.customer_id = o.customer_id
LEFT JOIN zip_centroids sz ON sz.geolocation_zip_code_prefix = s.seller_zip_code_prefix
LEFT JOIN zip_centroids cz ON cz.geolocation_zip_code_prefix = c.customer_zip_code_prefix
)
SELECT * FROM delivery_fact

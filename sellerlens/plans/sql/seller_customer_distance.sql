-- Great-circle km between seller and buyer zip centroids per delivered item.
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
o AS (SELECT DISTINCT order_id, customer_id FROM market_orders WHERE order_status = 'delivered'),
i AS (SELECT DISTINCT * FROM order_items),
c AS (SELECT DISTINCT customer_id, customer_zip_code_prefix FROM customers)
SELECT o.order_id, i.order_item_id, i.seller_id, s.seller_zip_code_prefix, c.customer_zip_code_prefix,
       2 * 6371.0088 * asin(sqrt(CASE WHEN pow(sin(radians(cz.geolocation_lat - sz.geolocation_lat) / 2), 2)
           + cos(radians(sz.geolocation_lat)) * cos(radians(cz.geolocation_lat)) * pow(sin(radians(cz.geolocation_lng - sz.geolocation_lng) / 2), 2) > 1 THEN 1.0 ELSE
           pow(sin(radians(cz.geolocation_lat - sz.geolocation_lat) / 2), 2)
           + cos(radians(sz.geolocation_lat)) * cos(radians(cz.geolocation_lat)) * pow(sin(radians(cz.geolocation_lng - sz.geolocation_lng) / 2), 2) END)) AS dlv_km
FROM o
JOIN i ON i.order_id = o.order_id
LEFT JOIN sellers s ON s.seller_id = i.seller_id
LEFT JOIN c ON c.customer_id = o.customer_id
LEFT JOIN zip_centroids sz ON sz.geolocation_zip_code_prefix = s.seller_zip_code_prefix
LEFT JOIN zip_centroids cz ON cz.geolocation_zip_code_prefix = c.customer_zip_code_prefix

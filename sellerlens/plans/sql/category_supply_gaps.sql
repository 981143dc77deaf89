-- Way of delivered goods and of the nearest seller, per category and buyer zip, over all pairs.
WITH g AS (
    SELECT * FROM geolocation
    WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_city IS NOT NULL
),
chosen AS (
    SELECT geolocation_zip_code_prefix, geolocation_city
    FROM g GROUP BY geolocation_zip_code_prefix, geolocation_city
    QUALIFY row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY count(*) DESC, geolocation_city) = 1
),
places AS (
    SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
    FROM g JOIN chosen USING (geolocation_zip_code_prefix, geolocation_city)
    GROUP BY ALL
)
,
lines AS (
    SELECT p.product_category_name AS category, c.customer_zip_code_prefix AS buyer, s.lat AS slat, s.lng AS slng
    FROM (SELECT DISTINCT order_id, customer_id FROM market_orders WHERE order_status = 'delivered') o
    JOIN (SELECT DISTINCT customer_id, customer_zip_code_prefix FROM customers) c USING (customer_id)
    JOIN (SELECT DISTINCT * FROM order_items) i USING (order_id)
    JOIN products p ON p.product_id = i.product_id AND p.product_category_name IS NOT NULL
    LEFT JOIN (SELECT seller_id, lat, lng FROM sellers JOIN places ON zip = seller_zip_code_prefix) s ON s.seller_id = i.seller_id
),
demand AS (
    SELECT category, buyer, places.lat, places.lng, count(*) AS items,
           avg(2 * 6371.0088 * asin(sqrt(least(1.0, CASE WHEN slat IS NOT NULL THEN pow(sin(radians(places.lat - slat) / 2), 2)
               + cos(radians(slat)) * cos(radians(places.lat)) * pow(sin(radians(places.lng - slng) / 2), 2) END))))
               FILTER (slat IS NOT NULL) AS mean_km
    FROM lines JOIN places ON places.zip = buyer
    GROUP BY ALL
),
sites AS (SELECT DISTINCT category, slat, slng FROM lines WHERE slat IS NOT NULL)
SELECT d.category AS product_category_name, d.buyer AS customer_zip_code_prefix, d.items, d.mean_km,
       min(2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin(radians(d.lat - slat) / 2), 2)
           + cos(radians(slat)) * cos(radians(d.lat)) * pow(sin(radians(d.lng - slng) / 2), 2)))))
           FILTER (slat IS NOT NULL) AS nearest_km
FROM demand d LEFT JOIN sites USING (category)
GROUP BY ALL

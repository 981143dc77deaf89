-- Buyer and seller zip prefixes without a centroid.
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
)
SELECT 'customer' AS role, customer_zip_code_prefix AS zip, count(*) AS records
FROM (SELECT DISTINCT * FROM customers) c
WHERE customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM zip_centroids)
GROUP BY 2
UNION ALL
SELECT 'seller', seller_zip_code_prefix, count(*)
FROM (SELECT DISTINCT * FROM sellers) s
WHERE seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM zip_centroids)
GROUP BY 2

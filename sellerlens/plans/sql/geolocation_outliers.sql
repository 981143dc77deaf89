-- Cleaned points more than 100 km from their zip centroid.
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
d AS (
    SELECT g.geolocation_zip_code_prefix, g.geolocation_lat, g.geolocation_lng, g.geolocation_city,
           2 * 6371.0088 * asin(sqrt(
               pow(sin(radians(z.geolocation_lat - g.geolocation_lat) / 2), 2)
               + cos(radians(g.geolocation_lat)) * cos(radians(z.geolocation_lat))
                 * pow(sin(radians(z.geolocation_lng - g.geolocation_lng) / 2), 2))) AS km
    FROM g JOIN chosen c USING (geolocation_zip_code_prefix, geolocation_city)
    JOIN zip_centroids z USING (geolocation_zip_code_prefix)
)
SELECT * FROM d WHERE km > 100

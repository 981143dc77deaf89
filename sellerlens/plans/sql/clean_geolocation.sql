-- Raw points of the chosen city spelling of each zip prefix (order: n DESC, geolocation_city).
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
)
SELECT g.geolocation_zip_code_prefix, g.geolocation_lat, g.geolocation_lng,
       g.geolocation_city, g.geolocation_state
FROM g
JOIN chosen c USING (geolocation_zip_code_prefix, geolocation_city)

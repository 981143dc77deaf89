-- Raw points per zip prefix and exact city spelling, kept by the geolocation stream.
SELECT geolocation_zip_code_prefix, geolocation_city, count(*) AS n
FROM geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_city IS NOT NULL
GROUP BY ALL

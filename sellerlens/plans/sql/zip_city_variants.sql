-- Zip prefixes with more than one city spelling.
WITH c AS (
    SELECT geolocation_zip_code_prefix, geolocation_city, count(*) AS n FROM geolocation
    WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_city IS NOT NULL GROUP BY ALL
)
SELECT geolocation_zip_code_prefix, count(*) AS variants,
       arg_min(geolocation_city, (-n, geolocation_city)) AS chosen_city,
       CAST(max(n) AS DOUBLE) / sum(n) AS chosen_share
FROM c GROUP BY 1 HAVING count(*) >= 2

-- A location for every buyer and seller zip, from its own points or from the zips that start like it.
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
wanted AS (
    SELECT zip, CASE WHEN length(zip) < 5 THEN lpad(zip, 5, '0') ELSE zip END AS sought
    FROM (SELECT customer_zip_code_prefix AS zip FROM customers UNION SELECT seller_zip_code_prefix FROM sellers)
    WHERE zip IS NOT NULL
),
near AS (
    SELECT w.zip, w.sought, n.n, avg(p.lat) AS lat, avg(p.lng) AS lng
    FROM wanted w CROSS JOIN generate_series(1, 5) n(n)
    JOIN places p ON length(w.sought) >= n.n AND left(p.zip, n.n) = left(w.sought, n.n)
    GROUP BY w.zip, w.sought, n.n
    QUALIFY row_number() OVER (PARTITION BY w.zip ORDER BY n.n DESC) = 1
)
SELECT w.zip, CASE WHEN p.zip IS NULL THEN near.lat ELSE p.lat END AS lat, CASE WHEN p.zip IS NULL THEN near.lng ELSE p.lng END AS lng,
       CAST(CASE WHEN p.zip IS NULL THEN coalesce(near.n, 0) ELSE length(w.sought) END AS INTEGER) AS matched
FROM wanted w
LEFT JOIN places p ON p.zip = w.sought
LEFT JOIN near ON near.zip = w.zip

-- Misspelt statuses, zip prefixes and state codes of the raw tables, with their proper values.
WITH cells AS (
    SELECT 'market_orders' AS "table", 'order_status' AS field, 'status' AS kind, order_status AS given FROM market_orders
    UNION ALL SELECT 'customers' AS "table", 'customer_zip_code_prefix' AS field, 'zip' AS kind, customer_zip_code_prefix AS given FROM customers
    UNION ALL SELECT 'customers' AS "table", 'customer_state' AS field, 'state' AS kind, customer_state AS given FROM customers
    UNION ALL SELECT 'sellers' AS "table", 'seller_zip_code_prefix' AS field, 'zip' AS kind, seller_zip_code_prefix AS given FROM sellers
    UNION ALL SELECT 'sellers' AS "table", 'seller_state' AS field, 'state' AS kind, seller_state AS given FROM sellers
    UNION ALL SELECT 'geolocation' AS "table", 'geolocation_zip_code_prefix' AS field, 'zip' AS kind, geolocation_zip_code_prefix AS given FROM geolocation
    UNION ALL SELECT 'geolocation' AS "table", 'geolocation_state' AS field, 'state' AS kind, geolocation_state AS given FROM geolocation
),
bare AS (SELECT *, trim(given, ' ') AS bare FROM cells WHERE given IS NOT NULL),
proper AS (
    SELECT *, CASE
        WHEN kind = 'zip' AND regexp_full_match(bare, '[0-9]{1,5}') THEN lpad(bare, 5, '0')
        WHEN kind = 'status' AND lower(bare) IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved') THEN lower(bare)
        WHEN kind = 'state' AND upper(bare) IN ('AC', 'AL', 'AM', 'AP', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MG', 'MS', 'MT', 'PA', 'PB', 'PE', 'PI', 'PR', 'RJ', 'RN', 'RO', 'RR', 'RS', 'SC', 'SE', 'SP', 'TO') THEN upper(bare)
    END AS repaired
    FROM bare
)
SELECT "table", field, given, repaired, count(*) AS rows
FROM proper WHERE given IS DISTINCT FROM repaired
GROUP BY ALL

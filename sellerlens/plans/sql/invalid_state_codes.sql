-- State values outside the 27 upper-case codes, per source.
SELECT 'sellers' AS source, seller_state AS value, count(*) AS rows FROM sellers
WHERE seller_state IS NULL OR seller_state NOT IN ('AC', 'AL', 'AM', 'AP', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MG', 'MS', 'MT', 'PA', 'PB', 'PE', 'PI', 'PR', 'RJ', 'RN', 'RO', 'RR', 'RS', 'SC', 'SE', 'SP', 'TO') GROUP BY 2
UNION ALL
SELECT 'customers', customer_state, count(*) FROM customers
WHERE customer_state IS NULL OR customer_state NOT IN ('AC', 'AL', 'AM', 'AP', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MG', 'MS', 'MT', 'PA', 'PB', 'PE', 'PI', 'PR', 'RJ', 'RN', 'RO', 'RR', 'RS', 'SC', 'SE', 'SP', 'TO') GROUP BY 2
UNION ALL
SELECT 'geolocation', geolocation_state, count(*) FROM geolocation
WHERE geolocation_state IS NULL OR geolocation_state NOT IN ('AC', 'AL', 'AM', 'AP', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MG', 'MS', 'MT', 'PA', 'PB', 'PE', 'PI', 'PR', 'RJ', 'RN', 'RO', 'RR', 'RS', 'SC', 'SE', 'SP', 'TO') GROUP BY 2

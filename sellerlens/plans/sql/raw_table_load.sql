-- Rows, distinct rows and rows with a null first column per raw table.
SELECT 'category_translation' AS "table", count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation)) AS distinct_rows,
       count(*) FILTER (WHERE product_category_name IS NULL) AS null_keys FROM category_translation
UNION ALL
SELECT 'customers' AS "table", count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS distinct_rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_keys FROM customers
UNION ALL
SELECT 'geolocation' AS "table", count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS distinct_rows,
       count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS null_keys FROM geolocation
UNION ALL
SELECT 'market_orders' AS "table", count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM market_orders)) AS distinct_rows,
       count(*) FILTER (WHERE order_id IS NULL) AS null_keys FROM market_orders
UNION ALL
SELECT 'order_items' AS "table", count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS distinct_rows,
       count(*) FILTER (WHERE order_id IS NULL) AS null_keys FROM order_items
UNION ALL
SELECT 'products' AS "table", count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS distinct_rows,
       count(*) FILTER (WHERE product_id IS NULL) AS null_keys FROM products
UNION ALL
SELECT 'sellers' AS "table", count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS distinct_rows,
       count(*) FILTER (WHERE seller_id IS NULL) AS null_keys FROM sellers

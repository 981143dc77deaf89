-- Rows, identical repeats and conflicting keys per raw table.
SELECT 'market_orders' AS "table", (SELECT count(*) FROM market_orders) AS rows,
       (SELECT count(*) FROM market_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_orders)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM market_orders) GROUP BY order_id HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'order_items' AS "table", (SELECT count(*) FROM order_items) AS rows,
       (SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT order_id, order_item_id FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id, order_item_id HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'customers' AS "table", (SELECT count(*) FROM customers) AS rows,
       (SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT customer_id FROM (SELECT DISTINCT * FROM customers) GROUP BY customer_id HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'sellers' AS "table", (SELECT count(*) FROM sellers) AS rows,
       (SELECT count(*) FROM sellers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT seller_id FROM (SELECT DISTINCT * FROM sellers) GROUP BY seller_id HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'products' AS "table", (SELECT count(*) FROM products) AS rows,
       (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT product_id FROM (SELECT DISTINCT * FROM products) GROUP BY product_id HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'category_translation' AS "table", (SELECT count(*) FROM category_translation) AS rows,
       (SELECT count(*) FROM category_translation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT product_category_name FROM (SELECT DISTINCT * FROM category_translation) GROUP BY product_category_name HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'geolocation' AS "table", (SELECT count(*) FROM geolocation) AS rows,
       (SELECT count(*) FROM geolocation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS repeated_rows,
       0 AS conflicting_keys

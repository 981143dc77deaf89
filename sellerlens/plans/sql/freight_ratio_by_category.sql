-- Freight over price and free-shipping share per category.
WITH i AS (SELECT DISTINCT * FROM order_items)
SELECT p.product_category_name, count(*) AS items, count(*) FILTER (WHERE i.freight_value = 0) AS free_items,
       CAST(sum(i.freight_value) FILTER (WHERE i.price IS NOT NULL AND i.freight_value IS NOT NULL) AS DOUBLE)
       / NULLIF(CAST(sum(i.price) FILTER (WHERE i.price IS NOT NULL AND i.freight_value IS NOT NULL) AS DOUBLE), 0) AS freight_ratio
FROM i LEFT JOIN products p ON p.product_id = i.product_id
GROUP BY 1

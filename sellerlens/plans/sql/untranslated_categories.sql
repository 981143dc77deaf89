-- Category keys used by products but missing from the lookup.
SELECT product_category_name, count(*) AS products FROM products
WHERE product_category_name IS NOT NULL
  AND product_category_name NOT IN (SELECT product_category_name FROM category_translation)
GROUP BY 1

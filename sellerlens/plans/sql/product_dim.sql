-- Each product with its category key and the English label from the lookup.
SELECT p.product_id, p.product_category_name, t.product_category_name_english
FROM products p
LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name

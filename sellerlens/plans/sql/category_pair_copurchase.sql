-- Category pairs bought together in at least five orders.
WITH c AS (
    SELECT DISTINCT i.order_id, p.product_category_name AS cat
    FROM order_items i JOIN products p ON p.product_id = i.product_id
    WHERE p.product_category_name IS NOT NULL
)
SELECT a.cat AS cat_a, b.cat AS cat_b, count(*) AS orders
FROM c a JOIN c b ON a.order_id = b.order_id AND a.cat < b.cat
GROUP BY ALL HAVING count(*) >= 5

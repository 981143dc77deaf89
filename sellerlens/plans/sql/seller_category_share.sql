-- Seller share of category revenue and category concentration.
WITH r AS (
    SELECT p.product_category_name, i.seller_id, sum(i.price) AS revenue
    FROM (SELECT DISTINCT * FROM order_items) i
    JOIN products p ON p.product_id = i.product_id
    WHERE i.order_id IN (SELECT order_id FROM market_orders WHERE order_status = 'delivered')
      AND i.seller_id IS NOT NULL AND p.product_category_name IS NOT NULL AND i.price IS NOT NULL
    GROUP BY ALL
),
s AS (
    SELECT *, CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY product_category_name) AS DOUBLE) AS share
    FROM r
)
SELECT product_category_name, seller_id, revenue, share,
       sum(share * share) OVER (PARTITION BY product_category_name) AS hhi
FROM s

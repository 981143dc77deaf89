-- Persons per seller and those buying from it in two or more orders.
WITH x AS (
    SELECT i.seller_id, c.customer_unique_id, count(DISTINCT o.order_id) AS n
    FROM (SELECT DISTINCT order_id, customer_id FROM market_orders WHERE order_status = 'delivered') o
    JOIN customers c ON c.customer_id = o.customer_id
    JOIN order_items i ON i.order_id = o.order_id
    GROUP BY ALL
)
SELECT seller_id, count(*) AS persons, count(*) FILTER (WHERE n >= 2) AS repeat_persons,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_share
FROM x GROUP BY 1

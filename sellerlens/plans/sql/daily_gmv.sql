-- Gross merchandise value, orders, cancellations and items per purchase day.
WITH o AS (SELECT DISTINCT order_id, order_status, order_purchase_timestamp FROM market_orders),
i AS (SELECT DISTINCT * FROM order_items)
SELECT CAST(o.order_purchase_timestamp AS DATE) AS purchase_date,
       count(DISTINCT o.order_id) AS orders,
       count(DISTINCT o.order_id) FILTER (WHERE o.order_status = 'canceled') AS canceled,
       count(i.order_id) AS items,
       coalesce(sum(coalesce(i.price, 0) + coalesce(i.freight_value, 0)), 0) AS gmv
FROM o LEFT JOIN i ON i.order_id = o.order_id
GROUP BY 1

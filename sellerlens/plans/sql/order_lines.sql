-- Every order joined to its items; orders without items kept once.
WITH o AS (
    SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp FROM market_orders
),
i AS (SELECT DISTINCT * FROM order_items)
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
       i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value
FROM o LEFT JOIN i ON i.order_id = o.order_id

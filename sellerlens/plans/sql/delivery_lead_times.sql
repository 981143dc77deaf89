-- Four calendar-day lead times per item of delivered orders.
WITH o AS (SELECT DISTINCT * FROM market_orders WHERE order_status = 'delivered'),
i AS (SELECT DISTINCT * FROM order_items)
SELECT o.order_id, i.order_item_id, i.seller_id,
       CAST(CAST(o.order_delivered_carrier_date AS DATE) - CAST(o.order_approved_at AS DATE) AS INTEGER) AS carrier_dif,
       CAST(CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_estimated_delivery_date AS DATE) AS INTEGER) AS estimate_dif,
       CAST(CAST(o.order_delivered_carrier_date AS DATE) - CAST(i.shipping_limit_date AS DATE) AS INTEGER) AS reliabl_dif,
       CAST(CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_purchase_timestamp AS DATE) AS INTEGER) AS dlv_time
FROM o LEFT JOIN i ON i.order_id = o.order_id

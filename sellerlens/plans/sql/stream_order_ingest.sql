-- One row per order, as ingested from the raw order stream.
SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp,
       order_delivered_customer_date, order_estimated_delivery_date
FROM market_orders

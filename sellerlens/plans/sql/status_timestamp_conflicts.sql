-- Orders whose timestamps contradict their status or each other.
WITH o AS (SELECT DISTINCT * FROM market_orders)
SELECT DISTINCT order_id, problem FROM (
    SELECT order_id, 'delivered_without_date' AS problem FROM o WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
    UNION ALL SELECT order_id, 'date_without_delivered' FROM o WHERE order_delivered_customer_date IS NOT NULL AND order_status <> 'delivered'
    UNION ALL SELECT order_id, 'handover_before_purchase' FROM o WHERE order_delivered_carrier_date < order_purchase_timestamp
    UNION ALL SELECT order_id, 'handover_before_approval' FROM o WHERE order_delivered_carrier_date < order_approved_at
    UNION ALL SELECT order_id, 'delivery_before_handover' FROM o WHERE order_delivered_customer_date < order_delivered_carrier_date
    UNION ALL SELECT order_id, 'odd_status_text' FROM o
        WHERE order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')
)

-- Sellers making their first live sale per month.
WITH a AS (
    SELECT DISTINCT i.seller_id, strftime(o.order_purchase_timestamp, '%Y%m') AS refym
    FROM (SELECT DISTINCT order_id, order_purchase_timestamp FROM market_orders WHERE order_status NOT IN ('canceled', 'unavailable')) o
    JOIN order_items i ON i.order_id = o.order_id
),
f AS (SELECT seller_id, min(refym) AS refym FROM a GROUP BY seller_id)
SELECT refym, count(*) AS new_sellers FROM f GROUP BY refym

-- Sellers active in a month with no delivered sales in the next month.
WITH a AS (
    SELECT DISTINCT i.seller_id, strftime(o.order_purchase_timestamp, '%Y%m') AS refym
    FROM (SELECT DISTINCT order_id, order_purchase_timestamp FROM market_orders WHERE order_status = 'delivered') o
    JOIN order_items i ON i.order_id = o.order_id
)
SELECT a.seller_id, a.refym FROM a
WHERE a.refym < '201810'
  AND NOT EXISTS (
    SELECT 1 FROM a b WHERE b.seller_id = a.seller_id
      AND b.refym = strftime(strptime(a.refym || '01', '%Y%m%d') + INTERVAL 1 MONTH, '%Y%m'))

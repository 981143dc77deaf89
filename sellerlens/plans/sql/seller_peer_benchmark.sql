-- Each seller's month against every other seller with the same main category, pair by pair.
WITH f AS (
    SELECT strftime(order_purchase_timestamp, '%Y%m') AS refym, seller_id, product_category_name AS category, coalesce(price, 0) AS price,
           CAST(order_delivered_customer_date AS DATE) - CAST(order_estimated_delivery_date AS DATE) AS late,
           CAST(order_delivered_carrier_date AS DATE) - CAST(order_approved_at AS DATE) AS dispatch
    FROM (SELECT DISTINCT * FROM market_orders WHERE order_status = 'delivered')
    JOIN (SELECT DISTINCT * FROM order_items WHERE seller_id IS NOT NULL) USING (order_id)
    LEFT JOIN products USING (product_id)
),
main AS (
    SELECT refym, seller_id, category FROM f GROUP BY refym, seller_id, category
    QUALIFY row_number() OVER (PARTITION BY refym, seller_id ORDER BY sum(price) DESC, category NULLS LAST) = 1
),
s AS (
    SELECT refym, seller_id, any_value(main.category) AS category, sum(price) AS revenue,
           avg(CASE WHEN late > 0 THEN 1 WHEN late <= 0 THEN 0 END) AS late_share, avg(dispatch) AS dispatch_days
    FROM f JOIN main USING (refym, seller_id) GROUP BY refym, seller_id
)
SELECT a.refym, a.seller_id, a.category, a.revenue, a.late_share, a.dispatch_days, count(b.seller_id) AS peers,
       avg(CAST(b.revenue < a.revenue AS INTEGER)) AS ahead_revenue,
       avg(CAST(b.late_share > a.late_share AS INTEGER)) AS ahead_late,
       avg(CAST(b.dispatch_days > a.dispatch_days AS INTEGER)) AS ahead_dispatch
FROM s a LEFT JOIN s b ON a.refym = b.refym AND a.category IS NOT DISTINCT FROM b.category AND a.seller_id <> b.seller_id
GROUP BY ALL

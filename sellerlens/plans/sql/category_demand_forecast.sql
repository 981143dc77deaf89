-- Least-squares trend of monthly item counts per category, from the month of its
-- first sale to 2018-08, extended to 2018-09 and floored at zero.
WITH live AS (
    SELECT DISTINCT order_id, order_purchase_timestamp FROM market_orders
    WHERE order_purchase_timestamp < TIMESTAMP '2018-09-01'
      AND order_status NOT IN ('canceled', 'unavailable')
),
lines AS (SELECT DISTINCT order_id, order_item_id, product_id FROM order_items),
sold AS (
    SELECT p.product_category_name AS category, date_trunc('month', live.order_purchase_timestamp)::DATE AS month, count(*) AS n
    FROM lines JOIN live USING (order_id) LEFT JOIN products p USING (product_id)
    GROUP BY ALL
),
calendar AS (
    SELECT category, unnest(generate_series(min(month), DATE '2018-08-01', INTERVAL 1 MONTH))::DATE AS month FROM sold GROUP BY category
),
history AS (
    SELECT c.category, c.month, datediff('month', DATE '2018-09-01', c.month) AS x, coalesce(s.n, 0) AS n
    FROM calendar c LEFT JOIN sold s ON c.category IS NOT DISTINCT FROM s.category AND c.month = s.month
)
SELECT category AS product_category_name, '201809' AS refym,
       greatest(CASE WHEN count(*) > 1 THEN regr_intercept(n, x) ELSE avg(n) END, 0.0) AS forecast_items,
       CAST(sum(n) FILTER (WHERE x = -1) AS BIGINT) AS last_items,
       avg(n) AS mean_items
FROM history GROUP BY category

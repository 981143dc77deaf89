-- Sellers whose handovers since 2018-07-01 take longer than before, by the running sum above its lowest point.
WITH h AS (
    SELECT DISTINCT seller_id, order_id, CAST(order_delivered_carrier_date AS DATE) AS d,
           CAST(order_delivered_carrier_date AS DATE) - CAST(order_approved_at AS DATE) AS days
    FROM market_orders JOIN order_items USING (order_id)
    WHERE order_status NOT IN ('canceled', 'unavailable') AND seller_id IS NOT NULL
      AND order_delivered_carrier_date < TIMESTAMP '2018-09-04' AND order_approved_at < TIMESTAMP '2018-09-04'
),
past AS (
    SELECT seller_id, avg(days) AS usual_days, stddev_pop(days) AS spread
    FROM h WHERE d < DATE '2018-07-01' GROUP BY seller_id HAVING count(*) >= 30 AND min(days) < max(days)
),
daily AS (
    SELECT seller_id, d, count(*) AS n, (avg(days) - any_value(usual_days)) / any_value(spread) * sqrt(count(*)) - 0.5 AS step
    FROM h JOIN past USING (seller_id) WHERE d >= DATE '2018-07-01' GROUP BY seller_id, d
),
summed AS (SELECT *, sum(step) OVER (PARTITION BY seller_id ORDER BY d) AS s FROM daily),
scored AS (SELECT *, s - least(0, min(s) OVER (PARTITION BY seller_id ORDER BY d)) AS score FROM summed),
last AS (
    SELECT seller_id, CAST(sum(n) AS BIGINT) AS recent, arg_max(score, d) AS score, coalesce(max(d) FILTER (score < 1e-9), DATE '2018-06-30') AS zero
    FROM scored GROUP BY seller_id
),
rise AS (SELECT seller_id, min(d) AS slow_since FROM daily JOIN last USING (seller_id) WHERE d > zero GROUP BY seller_id)
SELECT seller_id, usual_days, coalesce(recent, 0) AS recent, coalesce(score, 0.0) AS score, CASE WHEN score > 5 THEN slow_since END AS slow_since
FROM past LEFT JOIN last USING (seller_id) LEFT JOIN rise USING (seller_id)

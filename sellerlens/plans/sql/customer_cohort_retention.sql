-- Share of each first-purchase cohort active k months later.
WITH p AS (
    SELECT DISTINCT c.customer_unique_id, strftime(o.order_purchase_timestamp, '%Y%m') AS refym
    FROM market_orders o JOIN customers c ON c.customer_id = o.customer_id
    WHERE o.order_status NOT IN ('canceled', 'unavailable')
),
f AS (SELECT customer_unique_id, min(refym) AS cohort FROM p GROUP BY 1),
sz AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1),
a AS (
    SELECT f.cohort,
           CAST((CAST(substr(p.refym, 1, 4) AS INTEGER) * 12 + CAST(substr(p.refym, 5, 2) AS INTEGER))
              - (CAST(substr(f.cohort, 1, 4) AS INTEGER) * 12 + CAST(substr(f.cohort, 5, 2) AS INTEGER)) AS INTEGER) AS month_offset,
           count(*) AS active
    FROM p JOIN f USING (customer_unique_id) GROUP BY ALL
)
SELECT a.cohort, a.month_offset, sz.cohort_size, a.active, CAST(a.active AS DOUBLE) / sz.cohort_size AS share
FROM a JOIN sz USING (cohort)

-- Every raw item row and its price under the reason why it is, or is not, in the seller summary.
WITH o AS (SELECT DISTINCT order_id, order_status, order_purchase_timestamp AS bought FROM market_orders),
i AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
    ) AS copy
    FROM order_items
),
l AS (
    SELECT strftime(o.bought, '%Y%m') AS refym, i.seller_id, o.order_status, p.product_category_name, coalesce(i.price, 0) AS price,
           CASE WHEN copy > 1 THEN 'repeated'
                WHEN o.order_id IS NULL THEN 'unknown_order'
                WHEN o.bought >= TIMESTAMP '2018-09-04' THEN 'after_as_of'
                WHEN o.bought >= TIMESTAMP '2018-08-01' OR o.order_status = 'delivered' THEN 'reported'
                WHEN lower(trim(o.order_status, ' ')) = 'delivered' THEN 'misspelt_status'
                ELSE 'not_delivered' END AS reason
    FROM i LEFT JOIN o USING (order_id) LEFT JOIN products p USING (product_id)
),
g AS (
    SELECT *, sum(price) OVER (PARTITION BY reason, refym, seller_id, order_status, product_category_name) AS revenue FROM l
)
SELECT refym, CASE WHEN reason = 'reported' AND revenue <= 0 THEN 'not_summarised' ELSE reason END AS reason,
       count(*) AS items, CAST(sum(price) AS DECIMAL(22, 2)) AS amount
FROM g GROUP BY 1, 2

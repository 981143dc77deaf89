-- Row counts of the three datasets the sales job writes.
WITH product_dim_rows AS (
    SELECT p.product_id, p.product_category_name, t.product_category_name_english
    FROM products p
    LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
),
sales_fact_rows AS (
    WITH o AS (
        SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp,
               order_purchase_timestamp >= TIMESTAMP '2018-08-01' AS is_open
        FROM market_orders
        WHERE (order_status = 'delivered' AND order_purchase_timestamp < TIMESTAMP '2018-08-01')
           OR (order_purchase_timestamp >= TIMESTAMP '2018-08-01'
               AND order_purchase_timestamp < TIMESTAMP '2018-09-04')
    ),
    i AS (SELECT DISTINCT * FROM order_items),
    c AS (SELECT DISTINCT customer_id, customer_unique_id FROM customers),
    p AS (
        SELECT p.product_id, p.product_category_name, t.product_category_name_english
        FROM products p
        LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
    ),
    f AS (
        SELECT o.*, i.order_item_id, i.product_id, i.seller_id,
               CASE WHEN o.is_open THEN coalesce(i.price, 0) ELSE i.price END AS price,
               CASE WHEN o.is_open THEN coalesce(i.freight_value, 0) ELSE i.freight_value END AS freight_value
        FROM o LEFT JOIN i ON i.order_id = o.order_id
    )
    SELECT f.order_id, f.customer_id, f.order_status, f.order_purchase_timestamp,
           strftime(f.order_purchase_timestamp, '%Y') AS pur_year,
           strftime(f.order_purchase_timestamp, '%m') AS pur_month,
           strftime(f.order_purchase_timestamp, '%d') AS pur_day,
           strftime(f.order_purchase_timestamp, '%H:%M:%S') AS pur_time,
           strftime(f.order_purchase_timestamp, '%Y%m') AS refym,
           f.order_item_id, f.product_id, f.seller_id, f.price, f.freight_value,
           s.seller_city, s.seller_state,
           p.product_category_name, p.product_category_name_english,
           c.customer_unique_id,
           f.price + f.freight_value AS price2
    FROM f
    LEFT JOIN sellers s ON s.seller_id = f.seller_id
    LEFT JOIN p ON p.product_id = f.product_id
    LEFT JOIN c ON c.customer_id = f.customer_id
),
seller_sales_summary_rows AS (
    WITH o AS (
        SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp,
               order_purchase_timestamp >= TIMESTAMP '2018-08-01' AS is_open
        FROM market_orders
        WHERE (order_status = 'delivered' AND order_purchase_timestamp < TIMESTAMP '2018-08-01')
           OR (order_purchase_timestamp >= TIMESTAMP '2018-08-01'
               AND order_purchase_timestamp < TIMESTAMP '2018-09-04')
    ),
    i AS (SELECT DISTINCT * FROM order_items),
    c AS (SELECT DISTINCT customer_id, customer_unique_id FROM customers),
    p AS (
        SELECT p.product_id, p.product_category_name, t.product_category_name_english
        FROM products p
        LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
    ),
    f AS (
        SELECT o.*, i.order_item_id, i.product_id, i.seller_id,
               CASE WHEN o.is_open THEN coalesce(i.price, 0) ELSE i.price END AS price,
               CASE WHEN o.is_open THEN coalesce(i.freight_value, 0) ELSE i.freight_value END AS freight_value
        FROM o LEFT JOIN i ON i.order_id = o.order_id
    ),
    sales_fact AS (
    SELECT f.order_id, f.customer_id, f.order_status, f.order_purchase_timestamp,
           strftime(f.order_purchase_timestamp, '%Y') AS pur_year,
           strftime(f.order_purchase_timestamp, '%m') AS pur_month,
           strftime(f.order_purchase_timestamp, '%d') AS pur_day,
           strftime(f.order_purchase_timestamp, '%H:%M:%S') AS pur_time,
           strftime(f.order_purchase_timestamp, '%Y%m') AS refym,
           f.order_item_id, f.product_id, f.seller_id, f.price, f.freight_value,
           s.seller_city, s.seller_state,
           p.product_category_name, p.product_category_name_english,
           c.customer_unique_id,
           f.price + f.freight_value AS price2
    FROM f
    LEFT JOIN sellers s ON s.seller_id = f.seller_id
    LEFT JOIN p ON p.product_id = f.product_id
    LEFT JOIN c ON c.customer_id = f.customer_id
    
    ),
    g AS (
        SELECT refym, seller_id, order_status, seller_state, seller_city,
               product_category_name, product_category_name_english,
               count(DISTINCT order_id) AS cnt_order,
               count(DISTINCT customer_unique_id) AS cnt_cust,
               sum(price) AS amt_1, sum(price2) AS amt_2, sum(freight_value) AS f_value
        FROM sales_fact
        GROUP BY ALL
        HAVING sum(price) > 0
    )
    SELECT refym, seller_id, order_status, seller_state, seller_city, product_category_name,
           CASE product_category_name
               WHEN 'portateis_cozinha_e_preparadores_de_alimentos' THEN 'kitchen portals and food preparators'
               WHEN 'pc_gamer' THEN 'pc_gamer'
               ELSE product_category_name_english
           END AS product_category_name_english,
           CASE seller_state
               WHEN 'AC' THEN 'Acre' WHEN 'AL' THEN 'Alagoas' WHEN 'AM' THEN 'Amazonas'
               WHEN 'AP' THEN 'Amapa' WHEN 'BA' THEN 'Bahia' WHEN 'CE' THEN 'Ceara'
               WHEN 'DF' THEN 'Distrito Federal' WHEN 'ES' THEN 'Espirito Santo'
               WHEN 'GO' THEN 'Goias' WHEN 'MA' THEN 'Maranhao' WHEN 'MG' THEN 'Minas Gerais'
               WHEN 'MS' THEN 'Mato Grosso do Sul' WHEN 'MT' THEN 'Mato Grosso' WHEN 'PA' THEN 'Para'
               WHEN 'PB' THEN 'Paraiba' WHEN 'PE' THEN 'Pernambuco' WHEN 'PI' THEN 'Piaui'
               WHEN 'PR' THEN 'Parana' WHEN 'RJ' THEN 'Rio de Janeiro' WHEN 'RN' THEN 'Rio Grande do Norte'
               WHEN 'RO' THEN 'Rondonia' WHEN 'RR' THEN 'Roraima' WHEN 'RS' THEN 'Rio Grande do Sul'
               WHEN 'SC' THEN 'Santa Catarina' WHEN 'SE' THEN 'Sergipe' WHEN 'SP' THEN 'Sao Paulo'
               WHEN 'TO' THEN 'Tocantins' ELSE 'CHK'
           END AS id,
           cnt_order, cnt_cust, amt_1, amt_2, f_value,
           CAST(amt_1 AS DOUBLE) / NULLIF(cnt_cust, 0) AS unit_amt
    FROM g
)
SELECT 'product_dim' AS dataset, (SELECT count(*) FROM product_dim_rows) AS rows
UNION ALL
SELECT 'sales_fact' AS dataset, (SELECT count(*) FROM sales_fact_rows) AS rows
UNION ALL
SELECT 'seller_sales_summary' AS dataset, (SELECT count(*) FROM seller_sales_summary_rows) AS rows

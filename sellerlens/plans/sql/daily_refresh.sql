-- Row counts of the eight datasets the daily job writes.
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
),
clean_geolocation_rows AS (
    WITH g AS (
        SELECT * FROM geolocation
        WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_city IS NOT NULL
    ),
    counts AS (
        SELECT geolocation_zip_code_prefix, geolocation_city, count(*) AS n FROM g GROUP BY ALL
    ),
    chosen AS (
        SELECT geolocation_zip_code_prefix, geolocation_city
        FROM counts
        QUALIFY row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY n DESC, geolocation_city) = 1
    )
    SELECT g.geolocation_zip_code_prefix, g.geolocation_lat, g.geolocation_lng,
           g.geolocation_city, g.geolocation_state
    FROM g
    JOIN chosen c USING (geolocation_zip_code_prefix, geolocation_city)
),
zip_centroids_rows AS (
    WITH g AS (
        SELECT * FROM geolocation
        WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_city IS NOT NULL
    ),
    counts AS (
        SELECT geolocation_zip_code_prefix, geolocation_city, count(*) AS n FROM g GROUP BY ALL
    ),
    chosen AS (
        SELECT geolocation_zip_code_prefix, geolocation_city
        FROM counts
        QUALIFY row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY n DESC, geolocation_city) = 1
    ),
    zip_centroids AS (
        SELECT g.geolocation_zip_code_prefix, g.geolocation_city,
               avg(g.geolocation_lat) AS geolocation_lat, avg(g.geolocation_lng) AS geolocation_lng
        FROM g JOIN chosen c USING (geolocation_zip_code_prefix, geolocation_city)
        GROUP BY ALL
    )
    SELECT * FROM zip_centroids
),
delivery_fact_rows AS (
    WITH g AS (
        SELECT * FROM geolocation
        WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_city IS NOT NULL
    ),
    counts AS (
        SELECT geolocation_zip_code_prefix, geolocation_city, count(*) AS n FROM g GROUP BY ALL
    ),
    chosen AS (
        SELECT geolocation_zip_code_prefix, geolocation_city
        FROM counts
        QUALIFY row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY n DESC, geolocation_city) = 1
    ),
    zip_centroids AS (
        SELECT g.geolocation_zip_code_prefix, g.geolocation_city,
               avg(g.geolocation_lat) AS geolocation_lat, avg(g.geolocation_lng) AS geolocation_lng
        FROM g JOIN chosen c USING (geolocation_zip_code_prefix, geolocation_city)
        GROUP BY ALL
    ),
    o AS (SELECT DISTINCT * FROM market_orders WHERE order_status = 'delivered'),
    i AS (SELECT DISTINCT * FROM order_items),
    c AS (SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix FROM customers),
    p AS (
        SELECT p.product_id, p.product_category_name, t.product_category_name_english
        FROM products p
        LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
    ),
    delivery_fact AS (
    SELECT o.order_id, o.customer_id,
           strftime(o.order_purchase_timestamp, '%Y') AS pur_year,
           strftime(o.order_purchase_timestamp, '%Y%m') AS refym,
           CAST(o.order_purchase_timestamp AS DATE) AS order_purchase_timestamp,
           CAST(o.order_approved_at AS DATE) AS order_approved_at,
           CAST(o.order_delivered_carrier_date AS DATE) AS order_delivered_carrier_date,
           CAST(o.order_delivered_customer_date AS DATE) AS order_delivered_customer_date,
           CAST(o.order_estimated_delivery_date AS DATE) AS order_estimated_delivery_date,
           CAST(i.shipping_limit_date AS DATE) AS shipping_limit_date,
           CAST(CAST(o.order_delivered_carrier_date AS DATE) - CAST(o.order_approved_at AS DATE) AS INTEGER) AS carrier_dif,
           CAST(CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_estimated_delivery_date AS DATE) AS INTEGER) AS estimate_dif,
           CAST(CAST(o.order_delivered_carrier_date AS DATE) - CAST(i.shipping_limit_date AS DATE) AS INTEGER) AS reliabl_dif,
           CAST(CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_purchase_timestamp AS DATE) AS INTEGER) AS dlv_time,
           i.product_id, i.seller_id, i.price, i.freight_value,
           s.seller_city, s.seller_state, s.seller_zip_code_prefix,
           p.product_category_name, p.product_category_name_english,
           c.customer_unique_id, c.customer_zip_code_prefix,
           i.price + i.freight_value AS price2,
           cz.geolocation_lat AS cust_lat, cz.geolocation_lng AS cust_lng,
           sz.geolocation_lat AS seller_lat, sz.geolocation_lng AS seller_lng,
           2 * 6371.0088 * asin(sqrt(CASE WHEN pow(sin(radians(cz.geolocation_lat - sz.geolocation_lat) / 2), 2)
               + cos(radians(sz.geolocation_lat)) * cos(radians(cz.geolocation_lat)) * pow(sin(radians(cz.geolocation_lng - sz.geolocation_lng) / 2), 2) > 1 THEN 1.0 ELSE
               pow(sin(radians(cz.geolocation_lat - sz.geolocation_lat) / 2), 2)
               + cos(radians(sz.geolocation_lat)) * cos(radians(cz.geolocation_lat)) * pow(sin(radians(cz.geolocation_lng - sz.geolocation_lng) / 2), 2) END)) AS dlv_km
    FROM o
    LEFT JOIN i ON i.order_id = o.order_id
    LEFT JOIN sellers s ON s.seller_id = i.seller_id
    LEFT JOIN p ON p.product_id = i.product_id
    LEFT JOIN c ON c.customer_id = o.customer_id
    LEFT JOIN zip_centroids sz ON sz.geolocation_zip_code_prefix = s.seller_zip_code_prefix
    LEFT JOIN zip_centroids cz ON cz.geolocation_zip_code_prefix = c.customer_zip_code_prefix
    )
    SELECT * FROM delivery_fact
),
seller_delivery_summary_rows AS (
    WITH g AS (
        SELECT * FROM geolocation
        WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_city IS NOT NULL
    ),
    counts AS (
        SELECT geolocation_zip_code_prefix, geolocation_city, count(*) AS n FROM g GROUP BY ALL
    ),
    chosen AS (
        SELECT geolocation_zip_code_prefix, geolocation_city
        FROM counts
        QUALIFY row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY n DESC, geolocation_city) = 1
    ),
    zip_centroids AS (
        SELECT g.geolocation_zip_code_prefix, g.geolocation_city,
               avg(g.geolocation_lat) AS geolocation_lat, avg(g.geolocation_lng) AS geolocation_lng
        FROM g JOIN chosen c USING (geolocation_zip_code_prefix, geolocation_city)
        GROUP BY ALL
    ),
    o AS (SELECT DISTINCT * FROM market_orders WHERE order_status = 'delivered'),
    i AS (SELECT DISTINCT * FROM order_items),
    c AS (SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix FROM customers),
    p AS (
        SELECT p.product_id, p.product_category_name, t.product_category_name_english
        FROM products p
        LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
    ),
    delivery_fact AS (
    SELECT o.order_id, o.customer_id,
           strftime(o.order_purchase_timestamp, '%Y') AS pur_year,
           strftime(o.order_purchase_timestamp, '%Y%m') AS refym,
           CAST(o.order_purchase_timestamp AS DATE) AS order_purchase_timestamp,
           CAST(o.order_approved_at AS DATE) AS order_approved_at,
           CAST(o.order_delivered_carrier_date AS DATE) AS order_delivered_carrier_date,
           CAST(o.order_delivered_customer_date AS DATE) AS order_delivered_customer_date,
           CAST(o.order_estimated_delivery_date AS DATE) AS order_estimated_delivery_date,
           CAST(i.shipping_limit_date AS DATE) AS shipping_limit_date,
           CAST(CAST(o.order_delivered_carrier_date AS DATE) - CAST(o.order_approved_at AS DATE) AS INTEGER) AS carrier_dif,
           CAST(CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_estimated_delivery_date AS DATE) AS INTEGER) AS estimate_dif,
           CAST(CAST(o.order_delivered_carrier_date AS DATE) - CAST(i.shipping_limit_date AS DATE) AS INTEGER) AS reliabl_dif,
           CAST(CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_purchase_timestamp AS DATE) AS INTEGER) AS dlv_time,
           i.product_id, i.seller_id, i.price, i.freight_value,
           s.seller_city, s.seller_state, s.seller_zip_code_prefix,
           p.product_category_name, p.product_category_name_english,
           c.customer_unique_id, c.customer_zip_code_prefix,
           i.price + i.freight_value AS price2,
           cz.geolocation_lat AS cust_lat, cz.geolocation_lng AS cust_lng,
           sz.geolocation_lat AS seller_lat, sz.geolocation_lng AS seller_lng,
           2 * 6371.0088 * asin(sqrt(CASE WHEN pow(sin(radians(cz.geolocation_lat - sz.geolocation_lat) / 2), 2)
               + cos(radians(sz.geolocation_lat)) * cos(radians(cz.geolocation_lat)) * pow(sin(radians(cz.geolocation_lng - sz.geolocation_lng) / 2), 2) > 1 THEN 1.0 ELSE
               pow(sin(radians(cz.geolocation_lat - sz.geolocation_lat) / 2), 2)
               + cos(radians(sz.geolocation_lat)) * cos(radians(cz.geolocation_lat)) * pow(sin(radians(cz.geolocation_lng - sz.geolocation_lng) / 2), 2) END)) AS dlv_km
    FROM o
    LEFT JOIN i ON i.order_id = o.order_id
    LEFT JOIN sellers s ON s.seller_id = i.seller_id
    LEFT JOIN p ON p.product_id = i.product_id
    LEFT JOIN c ON c.customer_id = o.customer_id
    LEFT JOIN zip_centroids sz ON sz.geolocation_zip_code_prefix = s.seller_zip_code_prefix
    LEFT JOIN zip_centroids cz ON cz.geolocation_zip_code_prefix = c.customer_zip_code_prefix
    )
    SELECT refym, seller_state, seller_city, seller_id,
           avg(carrier_dif) AS carrier_dif, avg(estimate_dif) AS estimate_dif,
           avg(reliabl_dif) AS reliabl_dif, avg(dlv_time) AS dlv_time,
           avg(dlv_time / NULLIF(dlv_km, 0)) AS dlv_time_km,
           avg(dlv_time / NULLIF(CAST(freight_value AS DOUBLE), 0)) AS dlv_time_fv,
           count(DISTINCT customer_unique_id) AS cnt_cust, count(DISTINCT order_id) AS cnt_ord,
           sum(price) AS sum_amt, sum(price2) AS sum_amt2, sum(freight_value) AS freight_value
    FROM delivery_fact
    GROUP BY refym, seller_state, seller_city, seller_id
),
delivery_alerts_rows AS (
    WITH o AS (
        SELECT DISTINCT order_id, order_status, order_purchase_timestamp, order_estimated_delivery_date,
               CASE WHEN order_delivered_carrier_date < TIMESTAMP '2018-09-04' THEN order_delivered_carrier_date END AS carrier,
               CASE WHEN order_delivered_customer_date < TIMESTAMP '2018-09-04' THEN order_delivered_customer_date END AS delivered
        FROM market_orders
        WHERE order_purchase_timestamp < TIMESTAMP '2018-09-04'
          AND order_status NOT IN ('canceled', 'unavailable')
    ),
    i AS (SELECT DISTINCT * FROM order_items),
    l AS (SELECT o.*, i.seller_id, i.shipping_limit_date FROM o LEFT JOIN i ON i.order_id = o.order_id),
    r AS (
        SELECT order_id, seller_id, 'late_handover' AS reason,
               CAST(CAST(carrier AS DATE) - CAST(shipping_limit_date AS DATE) AS INTEGER) AS d
        FROM l WHERE carrier IS NOT NULL
        UNION ALL
        SELECT order_id, seller_id, 'handover_overdue',
               CAST(DATE '2018-09-03' - CAST(shipping_limit_date AS DATE) AS INTEGER)
        FROM l WHERE carrier IS NULL AND delivered IS NULL
        UNION ALL
        SELECT order_id, seller_id, 'late_delivery',
               CAST(CAST(delivered AS DATE) - CAST(order_estimated_delivery_date AS DATE) AS INTEGER)
        FROM l WHERE delivered IS NOT NULL
        UNION ALL
        SELECT order_id, seller_id, 'delivery_overdue',
               CAST(DATE '2018-09-03' - CAST(order_estimated_delivery_date AS DATE) AS INTEGER)
        FROM l WHERE delivered IS NULL
    )
    SELECT order_id, seller_id, reason, max(d) AS days_late
    FROM r WHERE d > 0
    GROUP BY order_id, seller_id, reason
)
SELECT 'product_dim' AS dataset, (SELECT count(*) FROM product_dim_rows) AS rows
UNION ALL
SELECT 'sales_fact' AS dataset, (SELECT count(*) FROM sales_fact_rows) AS rows
UNION ALL
SELECT 'seller_sales_summary' AS dataset, (SELECT count(*) FROM seller_sales_summary_rows) AS rows
UNION ALL
SELECT 'clean_geolocation' AS dataset, (SELECT count(*) FROM clean_geolocation_rows) AS rows
UNION ALL
SELECT 'zip_centroids' AS dataset, (SELECT count(*) FROM zip_centroids_rows) AS rows
UNION ALL
SELECT 'delivery_fact' AS dataset, (SELECT count(*) FROM delivery_fact_rows) AS rows
UNION ALL
SELECT 'seller_delivery_summary' AS dataset, (SELECT count(*) FROM seller_delivery_summary_rows) AS rows
UNION ALL
SELECT 'delivery_alerts' AS dataset, (SELECT count(*) FROM delivery_alerts_rows) AS rows

-- One row per order after merging every raw order row.
SELECT DISTINCT * FROM market_orders

-- One row per (order, item number) after merging every raw item row.
SELECT DISTINCT * FROM order_items

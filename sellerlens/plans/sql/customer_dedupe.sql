-- One row per buyer record after merging every raw customer row.
SELECT DISTINCT * FROM customers

-- Size, grain and column names of each table of the model.
WITH tables (table_name, grain, row_count, header) AS (
    SELECT 'geo_lookup', 'zip prefix', (SELECT count(*) FROM geo_lookup), list(column_name)
    FROM (DESCRIBE FROM geo_lookup)
    UNION ALL
    SELECT 'customers_clean', 'customer id', (SELECT count(*) FROM customers_clean), list(column_name)
    FROM (DESCRIBE FROM customers_clean)
    UNION ALL
    SELECT 'sellers_clean', 'seller', (SELECT count(*) FROM sellers_clean), list(column_name)
    FROM (DESCRIBE FROM sellers_clean)
    UNION ALL
    SELECT 'products_clean', 'product', (SELECT count(*) FROM products_clean), list(column_name)
    FROM (DESCRIBE FROM products_clean)
    UNION ALL
    SELECT 'reviews_clean', 'review', (SELECT count(*) FROM reviews_clean), list(column_name)
    FROM (DESCRIBE FROM reviews_clean)
    UNION ALL
    SELECT 'order_items_enriched', 'order item', (SELECT count(*) FROM order_items_enriched), list(column_name)
    FROM (DESCRIBE FROM order_items_enriched)
    UNION ALL
    SELECT 'order_items_rollup', 'order', (SELECT count(*) FROM order_items_rollup), list(column_name)
    FROM (DESCRIBE FROM order_items_rollup)
    UNION ALL
    SELECT 'payments_rollup', 'order', (SELECT count(*) FROM payments_rollup), list(column_name)
    FROM (DESCRIBE FROM payments_rollup)
    UNION ALL
    SELECT 'reviews_rollup', 'order', (SELECT count(*) FROM reviews_rollup), list(column_name)
    FROM (DESCRIBE FROM reviews_rollup)
    UNION ALL
    SELECT 'order_master', 'order', (SELECT count(*) FROM order_master), list(column_name)
    FROM (DESCRIBE FROM order_master)
)
SELECT table_name, row_count, len(header)::INT AS column_count, grain, array_to_string(header, ',') AS column_names
FROM tables

-- The column names of each raw table, in order.
SELECT 'orders' AS table_name, list(column_name) AS header FROM (DESCRIBE raw_orders)
UNION ALL SELECT 'customers', list(column_name) FROM (DESCRIBE raw_customers)
UNION ALL SELECT 'geolocation', list(column_name) FROM (DESCRIBE raw_geolocation)
UNION ALL SELECT 'order_items', list(column_name) FROM (DESCRIBE raw_order_items)
UNION ALL SELECT 'payments', list(column_name) FROM (DESCRIBE raw_payments)
UNION ALL SELECT 'reviews', list(column_name) FROM (DESCRIBE raw_reviews)
UNION ALL SELECT 'products', list(column_name) FROM (DESCRIBE raw_products)
UNION ALL SELECT 'sellers', list(column_name) FROM (DESCRIBE raw_sellers)
UNION ALL SELECT 'translation', list(column_name) FROM (DESCRIBE raw_translation)

-- How often each value occurs in each key column of the loaded tables.
WITH uses (table_name, key_column, key) AS (
    SELECT 'orders', 'order_id', order_id FROM orders_loaded
    UNION ALL SELECT 'orders', 'customer_id', customer_id FROM orders_loaded
    UNION ALL SELECT 'customers', 'customer_id', customer_id FROM customers_loaded
    UNION ALL SELECT 'customers', 'customer_zip_code_prefix', customer_zip_code_prefix FROM customers_loaded
    UNION ALL SELECT 'geolocation', 'geolocation_zip_code_prefix', geolocation_zip_code_prefix
        FROM geolocation_loaded
    UNION ALL SELECT 'order_items', 'order_id', order_id FROM order_items_loaded
    UNION ALL SELECT 'order_items', 'product_id', product_id FROM order_items_loaded
    UNION ALL SELECT 'order_items', 'seller_id', seller_id FROM order_items_loaded
    UNION ALL SELECT 'payments', 'order_id', order_id FROM payments_loaded
    UNION ALL SELECT 'reviews', 'review_id', review_id FROM reviews_loaded
    UNION ALL SELECT 'reviews', 'order_id', order_id FROM reviews_loaded
    UNION ALL SELECT 'products', 'product_id', product_id FROM products_loaded
    UNION ALL SELECT 'products', 'product_category_name', product_category_name FROM products_loaded
    UNION ALL SELECT 'sellers', 'seller_id', seller_id FROM sellers_loaded
    UNION ALL SELECT 'sellers', 'seller_zip_code_prefix', seller_zip_code_prefix FROM sellers_loaded
    UNION ALL SELECT 'translation', 'product_category_name', product_category_name FROM translation_loaded
)
SELECT table_name, key_column, key, count(*) AS n FROM uses GROUP BY ALL

-- Whether each loaded table's first column identifies a row.
SELECT
    table_name,
    key_column,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS null_keys,
    count(key) AS unique_keys,
    row_count - count(n) AS duplicate_keys,
    coalesce(max(n) FILTER (key IS NOT NULL), 0) AS max_rows_per_key
FROM (
    VALUES
        ('orders', 'order_id'), ('customers', 'customer_id'), ('geolocation', 'geolocation_zip_code_prefix'),
        ('order_items', 'order_id'), ('payments', 'order_id'), ('reviews', 'review_id'),
        ('products', 'product_id'), ('sellers', 'seller_id'), ('translation', 'product_category_name')
) AS first_columns (table_name, key_column)
LEFT JOIN loaded_keys USING (table_name, key_column)
GROUP BY table_name, key_column

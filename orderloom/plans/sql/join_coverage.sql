-- For each join of the order model, the rows without a partner and the partners without a use.
WITH joins (left_table, left_key, right_table, right_key) AS (
    VALUES
        ('products', 'product_category_name', 'translation', 'product_category_name'),
        ('customers', 'customer_zip_code_prefix', 'geolocation', 'geolocation_zip_code_prefix'),
        ('sellers', 'seller_zip_code_prefix', 'geolocation', 'geolocation_zip_code_prefix'),
        ('order_items', 'product_id', 'products', 'product_id'),
        ('order_items', 'seller_id', 'sellers', 'seller_id'),
        ('orders', 'customer_id', 'customers', 'customer_id'),
        ('orders', 'order_id', 'order_items', 'order_id'),
        ('orders', 'order_id', 'payments', 'order_id'),
        ('orders', 'order_id', 'reviews', 'order_id')
),
lefts AS (FROM joins LEFT JOIN loaded_keys ON table_name = left_table AND key_column = left_key),
rights AS (FROM joins JOIN loaded_keys ON table_name = right_table AND key_column = right_key)
SELECT
    left_table,
    right_table,
    coalesce(sum(lefts.n), 0)::BIGINT AS left_rows,
    coalesce(sum(lefts.n) FILTER (lefts.key IS NULL), 0)::BIGINT AS null_key_rows,
    coalesce(sum(lefts.n) FILTER (rights.key IS NOT NULL), 0)::BIGINT AS matched_rows,
    left_rows - null_key_rows - matched_rows AS unmatched_rows,
    count(rights.key) FILTER (lefts.key IS NULL) AS unused_right_keys
FROM lefts
FULL JOIN rights USING (left_table, right_table, key)
GROUP BY left_table, right_table

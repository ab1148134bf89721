-- The figures of the run summary.
WITH sizes (section, name, rows, columns) AS (
    SELECT 'raw_tables', table_name, row_count - duplicate_rows, column_count FROM raw_extraction_profile
    UNION ALL
    SELECT 'processed_outputs', export_name, row_count, column_count FROM order_etl_job
),
gaps AS (
    SELECT
        count(*) - count(order_delivered_customer_date) AS orders_missing_delivery_date,
        count(*) - count(order_delivered_carrier_date) AS orders_missing_carrier_date,
        count(*) - count(order_approved_at) AS orders_missing_approval_date,
        (SELECT count(*) - count(review_comment_message) FROM reviews_loaded) AS reviews_missing_comment_message,
        (SELECT count(*) - count(product_category_name) FROM products_loaded) AS products_missing_category_name
    FROM orders_loaded
)
SELECT section, name, metric, value FROM (UNPIVOT sizes ON "rows", "columns" INTO NAME metric VALUE value)
UNION ALL
SELECT 'data_quality', name, 'count', value FROM (UNPIVOT gaps ON COLUMNS(*))
UNION ALL
SELECT 'order_status_distribution', coalesce(order_status, '(missing)'), 'count', count(*)
FROM orders_loaded
GROUP BY ALL

-- Per parsed column, how many values were missing, unreadable and readable.
WITH cells AS (
    SELECT 'orders' AS table_name, column_name, cell FROM (SELECT DISTINCT * FROM orders_scanned)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('_(timestamp|at|date)$')))
    UNION ALL
    SELECT 'order_items', 'shipping_limit_date', shipping_limit_date
    FROM (SELECT DISTINCT * FROM order_items_scanned)
    UNION ALL
    SELECT 'reviews', column_name, cell FROM (SELECT DISTINCT * FROM reviews_scanned)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (review_creation_date, review_answer_timestamp))
    UNION ALL
    SELECT 'products', column_name, cell FROM (SELECT DISTINCT * FROM products_scanned)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('_(lenght|qty|g|cm)$')))
),
judged AS (
    SELECT
        *,
        CASE
            WHEN table_name = 'products'
            THEN regexp_full_match(stripped, '[-+.\deE]+') AND isfinite(TRY_CAST(stripped AS DOUBLE))
            ELSE try_strptime(stripped, ['%x %X', '%xT%X', '%x']) IS NOT NULL
        END IS TRUE AS readable
    FROM (SELECT *, trim(cell, (FROM white_space)) AS stripped FROM cells)
)
SELECT
    table_name,
    column_name,
    count(readable) AS row_count,
    count(readable) - count(cell) AS missing_count,
    count(cell) FILTER (NOT readable) AS unreadable_count,
    count(cell) FILTER (readable) AS readable_count
FROM (SELECT table_name, unnest(header) AS column_name FROM raw_headers)
LEFT JOIN judged USING (table_name, column_name)
WHERE regexp_matches(column_name, '_(timestamp|at|date|lenght|qty|g|cm)$')
GROUP BY table_name, column_name

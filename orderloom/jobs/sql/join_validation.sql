-- The sizes of both fact tables, and the master's repeated ids and null key fields.
WITH master AS (
    SELECT
        count(*) AS "rows",
        50 AS "columns",
        count(DISTINCT order_id) AS unique_order_ids,
        count(*) - count(DISTINCT [order_id]) AS duplicate_order_ids,
        count(*) - count(COLUMNS([
            'order_id', 'order_status', 'customer_state', 'primary_product_category', 'primary_seller_state',
            'order_value', 'payment_type_primary', 'review_score', 'delivery_days',
            'estimated_delivery_gap_days', 'is_late_delivery'
        ])) AS 'missing_\0'
    FROM order_master
)
SELECT 'order_master' AS dataset, name AS metric, value FROM (UNPIVOT master ON COLUMNS(*))
UNION ALL SELECT 'order_items_enriched', 'rows', count(*) FROM order_items_enriched
UNION ALL SELECT 'order_items_enriched', 'columns', 26

-- The measures in order of how they go with low scores and with long deliveries.
WITH pairs AS (
    SELECT
        target,
        unnest([
            'order_value', 'delivery_days', 'review_score', 'item_count', 'total_freight',
            'approval_lag_days', 'carrier_lag_days', 'estimated_delivery_gap_days', 'payment_installments_max'
        ]) AS column_name
    FROM unnest(['review_score', 'delivery_days']) AS targets (target)
),
rounded AS (
    SELECT target, column_name, round_even(r * 1e4, 0) / 1e4 AS r
    FROM pairs
    LEFT JOIN pairwise_correlations ON column_x = target AND column_y = column_name
    WHERE column_name <> target
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY target ORDER BY if(target = 'review_score', r, -r) NULLS LAST, column_name
    )::INT AS position
FROM rounded

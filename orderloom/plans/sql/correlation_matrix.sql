-- The lower triangle of the correlation matrix of nine measures.
WITH measures AS (
    FROM unnest([
        'order_value', 'delivery_days', 'review_score', 'item_count', 'total_freight',
        'approval_lag_days', 'carrier_lag_days', 'payment_installments_max', 'is_late_delivery'
    ]) WITH ORDINALITY AS listed (name, place)
)
SELECT x.name AS column_x, y.name AS column_y, r
FROM measures AS x
JOIN measures AS y ON y.place <= x.place
LEFT JOIN pairwise_correlations ON column_x = x.name AND column_y = y.name

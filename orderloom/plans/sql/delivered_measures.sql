-- One row per delivered order and numeric measure, also where the measure is null.
SELECT order_id, column_name, value::DOUBLE AS value
FROM delivered_orders
UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (
        order_value, delivery_days, review_score, item_count, total_freight, approval_lag_days,
        carrier_lag_days, estimated_delivery_gap_days, payment_installments_max, is_late_delivery
    )
)

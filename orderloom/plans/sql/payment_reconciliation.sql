-- The orders whose payments don't match their value.
SELECT
    order_id, order_status, order_value, payment_records, payment_value_total, payment_gap_value,
    CASE
        WHEN order_id NOT IN (SELECT order_id FROM payments_rollup) THEN 'no_payment'
        WHEN order_id NOT IN (SELECT order_id FROM order_items_rollup) THEN 'no_items'
        WHEN payment_gap_value > 0 THEN 'overpaid'
        ELSE 'underpaid'
    END AS finding
FROM order_master
WHERE payment_gap_value IS DISTINCT FROM 0

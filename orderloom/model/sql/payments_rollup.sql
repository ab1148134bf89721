-- Payments at one row per order.
SELECT
    order_id,
    count(payment_sequential) AS payment_records,
    coalesce(sum(payment_value), 0)::DOUBLE AS payment_value_total,
    max(payment_installments) AS payment_installments_max,
    first(payment_type ORDER BY votes DESC, payment_type) AS payment_type_primary,
    count(DISTINCT payment_type) AS payment_types_count
FROM (SELECT *, count(payment_type) OVER (PARTITION BY order_id, payment_type) AS votes FROM payments_loaded)
WHERE order_id IS NOT NULL
GROUP BY order_id

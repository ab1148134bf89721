-- The 12 customer states with the highest late rate.
SELECT
    row_number() OVER (ORDER BY late_orders / order_count DESC, customer_state)::INT AS position,
    customer_state,
    order_count AS total_orders,
    late_orders,
    late_orders / order_count AS late_rate,
    national_avg
FROM state_totals
QUALIFY position <= 12

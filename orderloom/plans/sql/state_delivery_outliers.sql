-- The orders whose delivery time lies outside the fences of their own state.
SELECT
    order_id,
    customer_state,
    delivery_days,
    q1 - 1.5 * (q3 - q1) AS iqr_lower,
    q3 + 1.5 * (q3 - q1) AS iqr_upper,
    if(delivery_days < q1, 'low', 'high') AS side
FROM (
    SELECT
        *,
        quantile_cont(delivery_days, 0.25) OVER (PARTITION BY customer_state) AS q1,
        quantile_cont(delivery_days, 0.75) OVER (PARTITION BY customer_state) AS q3
    FROM delivered_orders
    WHERE customer_state IS NOT NULL
)
WHERE delivery_days NOT BETWEEN iqr_lower AND iqr_upper

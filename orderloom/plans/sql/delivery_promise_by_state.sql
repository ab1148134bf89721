-- How far each state's promised date must move for 95% of its orders to be on time.
SELECT
    customer_state,
    count(*) AS order_count,
    median(estimated_delivery_gap_days) AS median_gap_days,
    list_sort(list(estimated_delivery_gap_days))[(95 * count(*) + 99) // 100] AS target_gap_days,
    ceil(target_gap_days)::BIGINT AS shift_days
FROM delivered_orders
WHERE customer_state IS NOT NULL AND estimated_delivery_gap_days IS NOT NULL
GROUP BY customer_state

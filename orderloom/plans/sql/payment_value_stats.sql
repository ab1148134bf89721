-- Count, mean and median order value per main payment type, from whole cents.
SELECT
    payment_type_primary,
    count(*) AS order_count,
    round_even(avg(round(order_value * 100)) / 100 * 1e2, 0) / 1e2 AS mean_order_value,
    round_even(median(round(order_value * 100)) / 100 * 1e2, 0) / 1e2 AS median_order_value
FROM delivered_orders
WHERE payment_type_primary IS NOT NULL
GROUP BY payment_type_primary

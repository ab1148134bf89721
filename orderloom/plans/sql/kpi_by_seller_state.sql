-- Delivery KPIs per main seller state with at least 100 delivered orders.
SELECT
    primary_seller_state AS seller_state,
    count(*) AS order_count,
    round_even(avg(delivery_days) * 1e4, 0) / 1e4 AS avg_delivery_days,
    round_even(avg(carrier_lag_days) * 1e4, 0) / 1e4 AS avg_carrier_lag,
    round_even(avg(is_late_delivery::DOUBLE) * 1e4, 0) / 1e4 AS late_delivery_rate,
    round_even(fsum(review_score) / order_count * 1e4, 0) / 1e4 AS avg_review_score
FROM delivered_orders
WHERE primary_seller_state IS NOT NULL
GROUP BY primary_seller_state
HAVING count(*) >= 100

-- Delivered orders per customer state, beside the figures of all delivered orders.
SELECT
    customer_state,
    count(*) AS order_count,
    sum(is_late_delivery)::BIGINT AS late_orders,
    avg(review_score) AS avg_review_score,
    (SELECT count(*) FROM delivered_orders) AS all_orders,
    (SELECT avg(review_score) FROM delivered_orders) AS overall_avg,
    (SELECT avg(is_late_delivery) FROM delivered_orders) AS national_avg
FROM delivered_orders
WHERE customer_state IS NOT NULL
GROUP BY customer_state

-- The headline figures of a cleaning run.
SELECT
    count(*) AS order_count,
    count(*) FILTER (is_delivered = 1) AS delivered_count,
    round_even(avg(is_delivered::DOUBLE) * 1e4, 0) / 1e4 AS delivered_share,
    round_even(avg(is_late_delivery::DOUBLE) FILTER (is_delivered = 1) * 1e4, 0) / 1e4
        AS late_delivery_rate_delivered,
    round_even(avg(review_score) FILTER (is_delivered = 1) * 1e4, 0) / 1e4 AS avg_review_score_delivered,
    count(*) FILTER (review_has_comment = 1) AS orders_with_review_comments,
    count(*) FILTER (contains_missing_product_metadata = 1) AS orders_with_missing_product_metadata
FROM order_master

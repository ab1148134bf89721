-- Ratings of delivered orders by the whole days that they came after the promise.
SELECT
    ceil(estimated_delivery_gap_days)::BIGINT AS days_late,
    count(*) AS order_count,
    count(*) FILTER (review_score > 0) AS reviewed_count,
    avg(review_score) FILTER (review_score > 0) AS avg_review_score,
    avg((review_score <= 2)::INT) FILTER (review_score > 0) AS poor_review_rate
FROM delivered_orders
WHERE estimated_delivery_gap_days IS NOT NULL
GROUP BY days_late

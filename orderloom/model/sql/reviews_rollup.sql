-- Reviews at one row per order.
SELECT
    order_id,
    avg(review_score::DOUBLE) AS review_score,
    max(review_has_comment) AS review_has_comment,
    min(review_creation_date) AS review_created_at,
    max(review_answer_timestamp) AS review_answered_at
FROM reviews_clean
WHERE order_id IS NOT NULL
GROUP BY order_id

-- The alerts once every order and review has arrived.
SELECT DISTINCT order_id, review_id, review_score, estimated_delivery_gap_days AS days_late
FROM reviews_loaded
JOIN order_lifecycle_features USING (order_id)
WHERE is_late_delivery = 1 AND review_score IN (1, 2)

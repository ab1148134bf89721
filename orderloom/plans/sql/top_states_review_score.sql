-- The mean score in the ten busiest customer states.
SELECT customer_state, avg_review_score, overall_avg
FROM state_totals
ORDER BY order_count DESC, customer_state
LIMIT 10

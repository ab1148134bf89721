-- Each delivered order's mean rank by score, value and delivery time.
WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY column_name ORDER BY value)
            + (count(*) OVER (PARTITION BY column_name, value) - 1) / 2 AS mean_rank
    FROM delivered_measures
    WHERE value IS NOT NULL
)
SELECT
    order_id,
    max(mean_rank) FILTER (column_name = 'review_score') AS review_score_rank,
    max(mean_rank) FILTER (column_name = 'order_value') AS order_value_rank,
    max(mean_rank) FILTER (column_name = 'delivery_days') AS delivery_days_rank
FROM ranked
GROUP BY order_id

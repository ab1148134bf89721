-- One row per order with everything known about it.
SELECT
    * REPLACE (coalesce(review_score, 0) AS review_score),
    round(coalesce(total_price, 0) + coalesce(total_freight, 0), 2) AS order_value,
    round(payment_value_total - order_value, 2) AS payment_gap_value,
    CASE
        WHEN review_score <= -0.1 THEN NULL
        WHEN coalesce(review_score, 0) <= 0.1 THEN 'no_review'
        WHEN review_score <= 2 THEN 'poor'
        WHEN review_score <= 3 THEN 'neutral'
        WHEN review_score <= 4 THEN 'good'
        WHEN review_score <= 5 THEN 'excellent'
    END AS review_label
FROM orders_loaded
LEFT JOIN customers_clean USING (customer_id)
LEFT JOIN order_items_rollup USING (order_id)
LEFT JOIN payments_rollup USING (order_id)
LEFT JOIN reviews_rollup USING (order_id)
LEFT JOIN order_lifecycle_features USING (order_id)

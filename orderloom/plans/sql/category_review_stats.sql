-- Median and mean score of the eight most ordered categories.
SELECT
    primary_product_category,
    round_even(median(review_score) * 1e3, 0) / 1e3 AS median_score,
    round_even(avg(review_score) * 1e3, 0) / 1e3 AS mean_score,
    count(*) AS order_count
FROM delivered_orders
WHERE primary_product_category IS NOT NULL
GROUP BY primary_product_category
ORDER BY order_count DESC, primary_product_category
LIMIT 8

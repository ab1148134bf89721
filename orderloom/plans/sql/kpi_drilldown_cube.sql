-- Unrounded KPIs of delivered orders for every combination of month, state and category.
SELECT
    coalesce(
        nullif(
            concat_ws(
                '+',
                CASE grouping(month) WHEN 0 THEN 'month' END,
                CASE grouping(state) WHEN 0 THEN 'state' END,
                CASE grouping(product_category) WHEN 0 THEN 'product_category' END
            ),
            ''
        ),
        'total'
    ) AS grain,
    month,
    state,
    product_category,
    count(*) AS order_count,
    count(DISTINCT customer_unique_id) AS customer_count,
    sum(order_value::DECIMAL(18, 2))::DOUBLE AS total_revenue,
    total_revenue / order_count AS avg_order_value,
    avg(is_late_delivery::DOUBLE) AS late_delivery_rate,
    fsum(review_score) / order_count AS avg_review_score,
    avg(delivery_days) AS avg_delivery_days
FROM (
    SELECT *, order_purchase_month AS month, customer_state AS state, primary_product_category AS product_category
    FROM delivered_orders
)
GROUP BY CUBE (month, state, product_category)
HAVING order_count > 0
    AND (grouping(month) = 1 OR month IS NOT NULL)
    AND (grouping(state) = 1 OR state IS NOT NULL)
    AND (grouping(product_category) = 1 OR product_category IS NOT NULL)

-- Active persons and revenue by month of first purchase and month of purchase.
WITH purchases AS (
    SELECT *, min(order_purchase_month) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM delivered_orders
    WHERE customer_unique_id IS NOT NULL AND order_purchase_month IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_unique_id) AS persons FROM purchases GROUP BY cohort_month)
SELECT
    cohort_month,
    order_purchase_month,
    count(DISTINCT customer_unique_id) AS active_persons,
    sum(order_value::DECIMAL(18, 2))::DOUBLE AS revenue,
    active_persons / persons AS retention_rate
FROM purchases
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, order_purchase_month, persons

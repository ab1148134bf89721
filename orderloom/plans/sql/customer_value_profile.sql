-- Recency, frequency and spend of each person.
SELECT
    customer_unique_id,
    count(*) AS order_count,
    sum(is_late_delivery)::BIGINT AS late_orders,
    sum(order_value::DECIMAL(18, 2))::DOUBLE AS total_spend,
    min(order_purchase_date) AS first_purchase_date,
    max(order_purchase_date) AS last_purchase_date,
    (max(max(order_purchase_date)) OVER () - max(order_purchase_date))::INT AS recency_days,
    first(is_late_delivery ORDER BY order_purchase_timestamp, order_id) AS first_order_late
FROM delivered_orders
WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
GROUP BY customer_unique_id

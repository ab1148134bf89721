-- The monthly delivery figures once every order has arrived.
SELECT
    order_purchase_month AS month,
    count(*) AS order_count,
    sum(is_delivered)::BIGINT AS delivered_count,
    sum(is_canceled)::BIGINT AS canceled_count,
    sum(is_late_delivery)::BIGINT AS late_count,
    avg(is_late_delivery) FILTER (is_delivered = 1) AS late_delivery_rate,
    avg(delivery_days) FILTER (is_delivered = 1) AS avg_delivery_days
FROM order_lifecycle_features
WHERE order_purchase_month IS NOT NULL
GROUP BY order_purchase_month

-- Delivered orders and their mean value per main payment type.
SELECT payment_type_primary, count(*) AS order_count, avg(order_value) AS avg_order_value
FROM delivered_orders
WHERE payment_type_primary IS NOT NULL
GROUP BY payment_type_primary

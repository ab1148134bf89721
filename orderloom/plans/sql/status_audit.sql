-- Uncleaned order rows per status, and those without a delivery date.
SELECT
    order_status,
    count(*) AS order_count,
    count(*) - count(order_delivered_customer_date) AS missing_delivery_count
FROM orders_scanned
WHERE order_status IS NOT NULL
GROUP BY order_status

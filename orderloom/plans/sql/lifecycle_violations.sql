-- One row per order and contradiction among its status and times.
WITH checks AS (
    SELECT
        order_id,
        order_status,
        order_purchase_timestamp IS NULL AS no_purchase_time,
        order_status = 'delivered' AND order_delivered_customer_date IS NULL AS delivered_without_receipt,
        order_status IS DISTINCT FROM 'delivered' AND order_delivered_customer_date IS NOT NULL
            AS receipt_without_delivered,
        order_approved_at < order_purchase_timestamp AS approved_before_purchase,
        order_delivered_carrier_date < order_approved_at AS carrier_before_approval,
        order_delivered_customer_date < order_delivered_carrier_date AS received_before_carrier
    FROM orders_loaded
)
SELECT order_id, violation, order_status
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (order_id, order_status)) INTO NAME violation VALUE holds)
WHERE holds

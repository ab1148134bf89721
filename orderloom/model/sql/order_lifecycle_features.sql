-- Each order's calendar fields, durations and flags.
SELECT
    order_id,
    order_purchase_timestamp::DATE AS order_purchase_date,
    strftime(order_purchase_timestamp, '%Y-%m') AS order_purchase_month,
    year(order_purchase_timestamp) || 'Q' || quarter(order_purchase_timestamp) AS order_purchase_quarter,
    year(order_purchase_timestamp)::INT AS order_purchase_year,
    dayname(order_purchase_timestamp) AS purchase_weekday,
    epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS delivery_days,
    epoch(order_approved_at - order_purchase_timestamp) / 86400 AS approval_lag_days,
    epoch(order_delivered_carrier_date - order_approved_at) / 86400 AS carrier_lag_days,
    epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400 AS estimated_delivery_gap_days,
    coalesce(order_status = 'delivered', false)::INT AS is_delivered,
    coalesce(order_status = 'canceled', false)::INT AS is_canceled,
    coalesce(order_status = 'delivered' AND estimated_delivery_gap_days > 0, false)::INT AS is_late_delivery
FROM orders_loaded

-- The table order_updates without exact repeats, cleaned.
SELECT
    update_id,
    extracted_at,
    trim(order_id, (FROM white_space)) AS order_id,
    trim(customer_id, (FROM white_space)) AS customer_id,
    trim(order_status, (FROM white_space)) AS order_status,
    try_strptime(trim(order_purchase_timestamp, (FROM white_space)), ['%x %X', '%xT%X', '%x'])
        AS order_purchase_timestamp,
    try_strptime(trim(order_approved_at, (FROM white_space)), ['%x %X', '%xT%X', '%x']) AS order_approved_at,
    try_strptime(trim(order_delivered_carrier_date, (FROM white_space)), ['%x %X', '%xT%X', '%x'])
        AS order_delivered_carrier_date,
    try_strptime(trim(order_delivered_customer_date, (FROM white_space)), ['%x %X', '%xT%X', '%x'])
        AS order_delivered_customer_date,
    try_strptime(trim(order_estimated_delivery_date, (FROM white_space)), ['%x %X', '%xT%X', '%x'])
        AS order_estimated_delivery_date
FROM (SELECT DISTINCT * FROM order_updates_scanned)

-- Each changing order's status history once every extract has arrived.
SELECT
    order_id,
    count(*) AS update_count,
    first(order_status ORDER BY extracted_at, update_id) AS first_status,
    last(order_status ORDER BY extracted_at, update_id) AS current_status,
    max(extracted_at) AS last_extracted_at,
    min(extracted_at) FILTER (order_status = 'delivered') AS first_delivered_at,
    last(
        if(order_status = 'delivered' AND order_delivered_customer_date > order_estimated_delivery_date, 1, 0)
        ORDER BY extracted_at, update_id
    ) AS is_late_delivery
FROM order_updates_loaded
GROUP BY order_id

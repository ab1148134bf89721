-- The unfinished orders of each date, from one row per order and date.
WITH spans AS (
    SELECT *, CASE
        WHEN order_status = 'delivered' THEN order_delivered_customer_date::DATE - 1
        WHEN order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped')
        THEN max(order_purchase_date) OVER ()
    END AS last_date
    FROM order_master
),
days AS (SELECT *, order_purchase_date + unnest(range(last_date - order_purchase_date + 1))::INT AS backlog_date FROM spans)
SELECT
    backlog_date,
    customer_state,
    CASE
        WHEN order_delivered_carrier_date::DATE <= backlog_date THEN 'in_transit'
        WHEN order_approved_at::DATE <= backlog_date THEN 'with_seller'
        ELSE 'awaiting_approval'
    END AS stage,
    count(*) AS order_count,
    count(*) FILTER (order_estimated_delivery_date::DATE <= backlog_date) AS overdue_count,
    sum(order_value::DECIMAL(18, 2))::DOUBLE AS backlog_value
FROM days
GROUP BY ALL

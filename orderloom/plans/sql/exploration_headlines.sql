-- One row of headline findings on delivered orders.
SELECT
    count(*) AS order_count,
    min(order_purchase_date) AS first_date,
    max(order_purchase_date) AS last_date,
    (SELECT order_purchase_month FROM monthly_volume WHERE is_peak) AS peak_month,
    (SELECT order_count FROM monthly_volume WHERE is_peak) AS peak_orders,
    median(order_value) AS median_order_value,
    avg(order_value) AS mean_order_value,
    count(*) FILTER (order_value > 500) AS orders_above_500,
    avg(if(order_value > 500, 100, 0)) AS pct_above_500,
    avg(if(customer_state = 'SP', 100, 0)) AS sp_share_pct,
    avg(if(isodow(order_purchase_date) >= 6, 100, 0)) AS weekend_share_pct,
    avg(review_score) FILTER (is_late_delivery = 0) AS mean_score_ontime,
    avg(review_score) FILTER (is_late_delivery = 1) AS mean_score_late,
    mean_score_ontime - mean_score_late AS score_gap
FROM delivered_orders

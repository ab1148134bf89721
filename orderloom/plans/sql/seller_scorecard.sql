-- Each seller's revenue, missed deadlines, late deliveries and ratings.
SELECT
    seller_id,
    seller_state,
    count(*) AS line_count,
    sum(line_value)::DOUBLE AS revenue,
    count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS missed_limit_lines,
    count(DISTINCT order_id) AS order_count,
    avg(is_late_delivery) FILTER (is_first) AS late_delivery_rate,
    avg(review_score) FILTER (is_first) AS avg_review_score,
    avg(carrier_lag_days) FILTER (is_first) AS avg_carrier_lag
FROM (SELECT *, row_number() OVER (PARTITION BY seller_id, order_id) = 1 AS is_first FROM delivered_lines)
JOIN delivered_orders USING (order_id)
WHERE seller_id IS NOT NULL
GROUP BY seller_id, seller_state

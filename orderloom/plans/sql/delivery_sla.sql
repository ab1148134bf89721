-- The delivered orders that came late, within one week and within two.
SELECT
    count(*) AS order_count,
    count(*) FILTER (is_late_delivery = 1) AS late_count,
    late_count / nullif(order_count, 0) * 100 AS late_pct,
    count(*) FILTER (delivery_days <= 7) AS within_7_count,
    within_7_count / nullif(order_count, 0) * 100 AS within_7_pct,
    count(*) FILTER (delivery_days <= 14) AS within_14_count,
    within_14_count / nullif(order_count, 0) * 100 AS within_14_pct
FROM delivered_orders

-- The value of each delivered order, capped at the 99th percentile.
SELECT quantile_cont(order_value, 0.99) OVER () AS cap, least(order_value, cap) AS value
FROM delivered_orders

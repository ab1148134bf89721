-- Each state's daily orders and revenue, with those of the trailing 28 days.
SELECT DISTINCT
    customer_state,
    order_purchase_date,
    count(*) OVER that_day AS order_count,
    (sum(order_value::DECIMAL(18, 2)) OVER that_day)::DOUBLE AS revenue,
    count(*) OVER four_weeks AS order_count_28d,
    (sum(order_value::DECIMAL(18, 2)) OVER four_weeks)::DOUBLE AS revenue_28d,
    avg(is_late_delivery) OVER four_weeks AS late_delivery_rate_28d
FROM delivered_orders
WHERE customer_state IS NOT NULL AND order_purchase_date IS NOT NULL
WINDOW
    that_day AS (PARTITION BY customer_state, order_purchase_date),
    four_weeks AS (PARTITION BY customer_state ORDER BY order_purchase_date RANGE INTERVAL 27 DAYS PRECEDING)

-- Delivered orders per weekday of purchase. The year 2024 began on a Monday.
SELECT
    number::INT AS weekday_number,
    dayname(make_date(2024, 1, number)) AS purchase_weekday,
    nullif(count(order_id), 0) AS order_count
FROM range(1, 8) AS week (number)
LEFT JOIN delivered_orders ON isodow(order_purchase_date) = number
GROUP BY number

-- Distinct order ids per uncleaned table, and the most rows that share one.
SELECT
    (SELECT count(DISTINCT order_id) FROM orders_scanned) AS orders_unique_order_id,
    (SELECT count(DISTINCT order_id) FROM order_items_scanned) AS order_items_unique_order_id,
    (SELECT count(DISTINCT order_id) FROM payments_scanned) AS payments_unique_order_id,
    (SELECT count(DISTINCT order_id) FROM reviews_scanned) AS reviews_unique_order_id,
    (SELECT nullif(max(n), 0) FROM (SELECT count(order_id) AS n FROM order_items_scanned GROUP BY order_id))
        AS max_items_per_order,
    (SELECT nullif(max(n), 0) FROM (SELECT count(order_id) AS n FROM payments_scanned GROUP BY order_id))
        AS max_payments_per_order

-- The control totals of a full refresh.
SELECT export_name, row_count, coalesce(orders, 0)::BIGINT AS order_count, round(coalesce(revenue, 0), 2) AS revenue
FROM (
    SELECT * EXCLUDE (column_count) FROM published_totals WHERE export_name <> 'kpi_by_seller_state'
    UNION ALL SELECT 'order_master', count(*), count(*), sum(order_value) FROM order_master
    UNION ALL SELECT 'delivered_orders', count(*), count(*), sum(order_value) FROM delivered_orders
)

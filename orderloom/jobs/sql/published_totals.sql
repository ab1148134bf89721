-- Rows, columns, orders and revenue of each published table.
SELECT
    'kpi_monthly' AS export_name,
    count(*) AS row_count,
    7 AS column_count,
    sum(order_count) AS orders,
    sum(total_revenue) AS revenue
FROM kpi_monthly
UNION ALL SELECT 'kpi_by_category', count(*), 7, sum(order_count), sum(total_revenue) FROM kpi_by_category
UNION ALL SELECT 'kpi_by_state', count(*), 7, sum(order_count), sum(total_revenue) FROM kpi_by_state
UNION ALL SELECT 'kpi_by_payment_type', count(*), 7, sum(order_count), sum(total_revenue) FROM kpi_by_payment_type
UNION ALL SELECT 'kpi_by_seller_state', count(*), 6, sum(order_count), NULL FROM kpi_by_seller_state
UNION ALL SELECT 'dashboard_dataset', count(*), 54, count(*), sum(order_value) FROM dashboard_dataset

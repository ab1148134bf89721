-- Delivered orders per purchase month, with the peak marked.
SELECT
    month AS order_purchase_month,
    order_count,
    row_number() OVER (ORDER BY order_count DESC, month) = 1 AS is_peak
FROM kpi_monthly

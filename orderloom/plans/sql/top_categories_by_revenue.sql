-- The 15 main categories with the highest revenue from delivered orders.
SELECT
    row_number() OVER (ORDER BY total_revenue DESC, product_category)::INT AS position,
    product_category AS primary_product_category,
    total_revenue,
    order_count
FROM kpi_by_category
QUALIFY position <= 15

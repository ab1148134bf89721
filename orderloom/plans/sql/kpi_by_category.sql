-- KPIs of delivered orders per main category.
SELECT
    product_category, total_revenue, order_count,
    avg_order_value, avg_review_score, late_delivery_rate, avg_delivery_days
FROM rounded_kpis
WHERE grain = 'product_category'

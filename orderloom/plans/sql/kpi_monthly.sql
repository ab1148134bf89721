-- KPIs of delivered orders per purchase month.
SELECT month, total_revenue, order_count, avg_order_value, late_delivery_rate, avg_review_score, avg_delivery_days
FROM rounded_kpis
WHERE grain = 'month'

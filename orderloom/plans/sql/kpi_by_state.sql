-- KPIs of delivered orders per customer state.
SELECT state, order_count, total_revenue, avg_order_value, avg_review_score, late_delivery_rate, avg_delivery_days
FROM rounded_kpis
WHERE grain = 'state'

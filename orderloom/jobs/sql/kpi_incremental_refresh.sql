-- The monthly KPIs computed afresh over the merged orders, with the months that an update touched.
WITH touched AS (
    SELECT strftime(order_purchase_timestamp, '%Y-%m')
    FROM (FROM orders_loaded UNION ALL BY NAME FROM orders_upsert)
    SEMI JOIN order_updates_loaded USING (order_id)
),
monthly AS (
    SELECT
        strftime(order_purchase_timestamp, '%Y-%m') AS month,
        sum(coalesce(total_price + total_freight, 0)::DECIMAL(18, 2))::DOUBLE AS total_revenue,
        count(*) AS order_count,
        total_revenue / order_count AS avg_order_value,
        count(*) FILTER (order_delivered_customer_date > order_estimated_delivery_date) / order_count
            AS late_delivery_rate,
        fsum(coalesce(review_score, 0)) / order_count AS avg_review_score,
        avg(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400) AS avg_delivery_days
    FROM orders_upsert
    LEFT JOIN order_items_rollup USING (order_id)
    LEFT JOIN reviews_rollup USING (order_id)
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
    GROUP BY month
)
SELECT
    month,
    total_revenue,
    order_count,
    round_even(COLUMNS('^(avg|late)_') * 1e4, 0) / 1e4,
    coalesce(month IN (FROM touched), false) AS refreshed
FROM monthly

-- KPIs and shares of delivered orders per main payment type.
WITH types AS (
    SELECT
        payment_type_primary AS payment_type,
        count(*) AS order_count,
        sum(order_value::DECIMAL(18, 2))::DOUBLE AS total_revenue,
        round_even(total_revenue / order_count * 1e4, 0) / 1e4 AS avg_order_value,
        round_even(avg(payment_installments_max::DOUBLE) * 1e4, 0) / 1e4 AS avg_installments
    FROM delivered_orders
    WHERE payment_type_primary IS NOT NULL
    GROUP BY payment_type_primary
)
SELECT
    *,
    round_even(order_count / sum(order_count) OVER () * 100 * 1e2, 0) / 1e2 AS order_share_pct,
    round_even(total_revenue / nullif(sum(total_revenue) OVER (), 0) * 100 * 1e2, 0) / 1e2 AS revenue_share_pct
FROM types

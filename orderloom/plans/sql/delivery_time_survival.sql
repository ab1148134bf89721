-- The Kaplan-Meier share of orders received within each number of days.
WITH spells AS (
    SELECT
        is_delivered,
        ceil(CASE
            WHEN is_delivered = 1 THEN delivery_days
            WHEN order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped')
            THEN epoch(max(order_purchase_timestamp) OVER () - order_purchase_timestamp) / 86400
        END)::BIGINT AS day
    FROM order_master
),
days AS (
    SELECT
        day,
        (SELECT count(*) FROM spells AS longer WHERE longer.day >= spells.day) AS waiting,
        sum(is_delivered)::BIGINT AS received
    FROM spells
    WHERE day >= 0
    GROUP BY day
)
SELECT *, 1 - product(1 - received / waiting) OVER (ORDER BY day) AS received_share FROM days

-- The step that made each late order late, in seconds against the medians of on-time orders.
WITH timed AS (
    SELECT
        *,
        epoch(order_approved_at - order_purchase_timestamp) AS approval,
        epoch(order_delivered_carrier_date - order_approved_at) AS handover,
        epoch(order_delivered_customer_date - order_delivered_carrier_date) AS transit,
        approval >= 0 AND handover >= 0 AND transit >= 0 AS is_complete
    FROM delivered_orders
),
norms AS (
    SELECT
        primary_seller_state, customer_state, grouping(customer_state) AS is_overall, count(*) AS n,
        [median(approval), median(handover), median(transit)] AS medians
    FROM timed
    WHERE is_complete AND is_late_delivery = 0
    GROUP BY GROUPING SETS ((primary_seller_state, customer_state), ())
),
normed AS (
    SELECT timed.*, IF(n >= 30, medians, (SELECT medians FROM norms WHERE is_overall = 1)) AS norm
    FROM timed LEFT JOIN norms USING (primary_seller_state, customer_state)
    WHERE is_late_delivery = 1
),
judged AS (
    SELECT
        *,
        [approval - norm[1], handover - norm[2], transit - norm[3]] AS excesses,
        CASE WHEN is_complete THEN list_max(excesses) END AS worst
    FROM normed
)
SELECT
    order_id, primary_seller_state, customer_state, estimated_delivery_gap_days AS days_late,
    CASE
        WHEN worst IS NULL THEN 'unknown'
        WHEN worst <= 0 THEN 'promise'
        ELSE ['approval', 'handover', 'transit'][list_position(excesses, worst)]
    END AS cause,
    CASE WHEN worst > 0 THEN worst / 86400 END AS excess_days
FROM judged

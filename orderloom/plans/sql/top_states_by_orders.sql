-- The 12 customer states with most delivered orders.
SELECT
    row_number() OVER (ORDER BY order_count DESC, customer_state)::INT AS position,
    customer_state,
    order_count,
    order_count / all_orders * 100 AS share_pct
FROM state_totals
QUALIFY position <= 12

-- Every state of every order that differs from the one before.
WITH extracts AS (
    SELECT *, to_json([
        customer_id, order_status, order_purchase_timestamp::VARCHAR, order_approved_at::VARCHAR,
        order_delivered_carrier_date::VARCHAR, order_delivered_customer_date::VARCHAR,
        order_estimated_delivery_date::VARCHAR
    ])::VARCHAR AS state
    FROM (FROM orders_loaded UNION ALL BY NAME FROM order_updates_loaded)
    QUALIFY row_number() OVER (PARTITION BY order_id, extracted_at ORDER BY update_id DESC) = 1
),
changes AS (
    SELECT * FROM extracts
    QUALIFY state != lag(state, 1, '') OVER (PARTITION BY order_id ORDER BY extracted_at NULLS FIRST)
)
SELECT
    order_id,
    (row_number() OVER in_time)::INT AS version,
    * EXCLUDE (order_id, update_id, extracted_at, state),
    extracted_at AS valid_from,
    lead(extracted_at) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY order_id ORDER BY extracted_at NULLS FIRST)

-- Every order in its newest state.
SELECT *
FROM (FROM orders_loaded UNION ALL BY NAME FROM order_updates_loaded)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC NULLS LAST, update_id DESC) = 1

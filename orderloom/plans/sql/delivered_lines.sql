-- The lines of delivered orders, with their exact value.
SELECT *, coalesce(price, 0)::DECIMAL(18, 2) + coalesce(freight_value, 0)::DECIMAL(18, 2) AS line_value
FROM order_items_enriched
SEMI JOIN delivered_orders USING (order_id)

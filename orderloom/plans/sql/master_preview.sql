-- The key fields of the ten orders with the smallest ids.
SELECT
    row_number() OVER (ORDER BY order_id)::INT AS position,
    order_id, order_status, customer_state, primary_product_category, primary_seller_state, order_value,
    payment_type_primary, review_score, delivery_days, estimated_delivery_gap_days, is_late_delivery
FROM order_master
QUALIFY position <= 10

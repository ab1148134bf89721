-- Each order's verdict under the data dictionary.
WITH checked AS (
    SELECT
        order_id,
        order_value,
        nullif(concat_ws(
            ',',
            CASE WHEN customer_id IS NULL THEN 'customer_id' END,
            CASE WHEN customer_state NOT SIMILAR TO '[A-Z]{2}' THEN 'customer_state' END,
            CASE WHEN customer_unique_id IS NULL THEN 'customer_unique_id' END,
            CASE WHEN geolocation_state NOT SIMILAR TO '[A-Z]{2}' THEN 'geolocation_state' END,
            CASE WHEN order_estimated_delivery_date IS NULL THEN 'order_estimated_delivery_date' END,
            CASE WHEN order_id IS NULL THEN 'order_id' END,
            CASE WHEN order_purchase_timestamp IS NULL THEN 'order_purchase_timestamp' END,
            CASE WHEN order_status NOT IN (
                'created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'canceled', 'unavailable'
            ) THEN 'order_status' END,
            CASE WHEN payment_type_primary NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card')
                THEN 'payment_type_primary' END,
            CASE WHEN primary_seller_state NOT SIMILAR TO '[A-Z]{2}' THEN 'primary_seller_state' END,
            CASE WHEN review_score != 0 AND review_score NOT BETWEEN 1 AND 5 THEN 'review_score' END,
            CASE WHEN zip_code_prefix IS NULL THEN 'zip_code_prefix' END
        ), '') AS failed_columns
    FROM master_csv_reload
)
SELECT order_id, IF(failed_columns IS NULL, 'released', 'quarantined') AS outcome, failed_columns, order_value
FROM checked

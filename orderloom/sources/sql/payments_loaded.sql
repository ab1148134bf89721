-- The table payments without exact repeats, cleaned.
SELECT
    trim(order_id, (FROM white_space)) AS order_id,
    payment_sequential,
    trim(payment_type, (FROM white_space)) AS payment_type,
    payment_installments,
    payment_value
FROM (SELECT DISTINCT * FROM payments_scanned)

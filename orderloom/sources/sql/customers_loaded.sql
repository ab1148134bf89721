-- The table customers without exact repeats, cleaned.
SELECT
    trim(customer_id, (FROM white_space)) AS customer_id,
    trim(customer_unique_id, (FROM white_space)) AS customer_unique_id,
    customer_zip_code_prefix,
    trim(customer_city, (FROM white_space)) AS customer_city,
    trim(customer_state, (FROM white_space)) AS customer_state
FROM (SELECT DISTINCT * FROM customers_scanned)

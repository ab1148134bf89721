-- The table sellers without exact repeats, cleaned.
SELECT
    trim(seller_id, (FROM white_space)) AS seller_id,
    seller_zip_code_prefix,
    trim(seller_city, (FROM white_space)) AS seller_city,
    trim(seller_state, (FROM white_space)) AS seller_state
FROM (SELECT DISTINCT * FROM sellers_scanned)

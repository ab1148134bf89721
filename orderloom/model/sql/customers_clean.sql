-- Customers with the location of their zip prefix.
SELECT
    customer_id,
    customer_unique_id,
    customer_zip_code_prefix AS zip_code_prefix,
    place.* EXCLUDE (zip_code_prefix),
    coalesce(customer_city, geolocation_city) AS customer_city,
    coalesce(customer_state, geolocation_state) AS customer_state
FROM customers_loaded
LEFT JOIN geo_lookup AS place ON place.zip_code_prefix = customer_zip_code_prefix

-- Sellers with the location of their zip prefix.
SELECT
    seller_id,
    seller_zip_code_prefix AS zip_code_prefix,
    place.* EXCLUDE (zip_code_prefix),
    coalesce(seller_city, geolocation_city) AS seller_city,
    coalesce(seller_state, geolocation_state) AS seller_state
FROM sellers_loaded
LEFT JOIN geo_lookup AS place ON place.zip_code_prefix = seller_zip_code_prefix

-- The table geolocation without exact repeats, cleaned.
SELECT
    geolocation_zip_code_prefix,
    geolocation_lat,
    geolocation_lng,
    trim(geolocation_city, (FROM white_space)) AS geolocation_city,
    trim(geolocation_state, (FROM white_space)) AS geolocation_state
FROM (SELECT DISTINCT * FROM geolocation_scanned)

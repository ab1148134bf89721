-- Per zip prefix, the mean position and the commonest city and state.
SELECT
    geolocation_zip_code_prefix AS zip_code_prefix,
    avg(geolocation_lat) AS geolocation_lat,
    avg(geolocation_lng) AS geolocation_lng,
    first(geolocation_city ORDER BY city_votes DESC, geolocation_city) AS geolocation_city,
    first(geolocation_state ORDER BY state_votes DESC, geolocation_state) AS geolocation_state
FROM (
    SELECT
        *,
        count(geolocation_city) OVER (PARTITION BY geolocation_zip_code_prefix, geolocation_city) AS city_votes,
        count(geolocation_state) OVER (PARTITION BY geolocation_zip_code_prefix, geolocation_state) AS state_votes
    FROM geolocation_loaded
)
WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY geolocation_zip_code_prefix

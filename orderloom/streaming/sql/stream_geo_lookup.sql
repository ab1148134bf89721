-- The zip-prefix lookup once every point has arrived.
SELECT place.*, count(*) AS point_count
FROM geo_lookup AS place
JOIN geolocation_loaded ON geolocation_zip_code_prefix = zip_code_prefix
GROUP BY ALL

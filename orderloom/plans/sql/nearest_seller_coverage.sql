-- Each located zip prefix of delivered orders against every located seller.
WITH demand AS (
    SELECT
        zip_code_prefix, geolocation_lat AS lat, geolocation_lng AS lng,
        count(*) AS order_count, avg(delivery_days) AS avg_delivery_days
    FROM delivered_orders
    WHERE isfinite(geolocation_lat) AND isfinite(geolocation_lng)
    GROUP BY ALL
),
supply AS (SELECT * FROM sellers_clean WHERE isfinite(geolocation_lat) AND isfinite(geolocation_lng)),
distances AS (
    SELECT demand.zip_code_prefix, seller_id, 2 * 6371 * asin(sqrt(least(1, abs(
        sin(radians(geolocation_lat - lat) / 2) ** 2
        + cos(radians(lat)) * cos(radians(geolocation_lat)) * sin(radians(geolocation_lng - lng) / 2) ** 2
    )))) AS km
    FROM demand, supply
)
SELECT
    zip_code_prefix, order_count, avg_delivery_days,
    first(seller_id ORDER BY km, seller_id) AS nearest_seller_id,
    min(km) AS nearest_seller_km,
    count(*) FILTER (km <= 100) AS sellers_within_100km
FROM demand LEFT JOIN distances USING (zip_code_prefix)
GROUP BY ALL

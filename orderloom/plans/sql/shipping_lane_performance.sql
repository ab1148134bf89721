-- Distance, delivery time and lateness per route from seller state to customer state.
WITH parcels AS (
    SELECT DISTINCT order_id, seller_id, seller_state, geolocation_lat AS from_lat, geolocation_lng AS from_lng
    FROM order_items_enriched
)
SELECT
    seller_state,
    customer_state,
    count(*) AS shipment_count,
    avg(2 * 6371 * asin(sqrt(
        sin(radians(geolocation_lat - from_lat) / 2) ^ 2
        + cos(radians(from_lat)) * cos(radians(geolocation_lat)) * sin(radians(geolocation_lng - from_lng) / 2) ^ 2
    ))) AS avg_distance_km,
    median(delivery_days) AS median_delivery_days,
    avg(is_late_delivery) AS late_delivery_rate
FROM parcels
JOIN delivered_orders USING (order_id)
WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY seller_state, customer_state

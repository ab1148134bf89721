-- Order lines at one row per order.
SELECT
    order_id,
    count(order_item_id) AS item_count,
    count(DISTINCT product_id) AS unique_products,
    count(DISTINCT seller_id) AS unique_sellers,
    coalesce(sum(price::DECIMAL(18, 2)), 0)::DOUBLE AS total_price,
    coalesce(sum(freight_value::DECIMAL(18, 2)), 0)::DOUBLE AS total_freight,
    avg(price) AS avg_item_price,
    max(price) AS max_item_price,
    first(category ORDER BY category_votes DESC, category) AS primary_product_category,
    first(seller_state ORDER BY state_votes DESC, seller_state) AS primary_seller_state,
    max(product_has_missing_metadata) AS contains_missing_product_metadata
FROM (
    SELECT
        *,
        product_category_name_clean AS category,
        count(category) OVER (PARTITION BY order_id, category) AS category_votes,
        count(seller_state) OVER (PARTITION BY order_id, seller_state) AS state_votes
    FROM order_items_enriched
)
WHERE order_id IS NOT NULL
GROUP BY order_id

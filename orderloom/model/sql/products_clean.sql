-- Products with translated categories and medians in place of missing or unreadable attributes.
WITH numbers AS (
    SELECT
        product_id,
        product_category_name,
        CASE
            WHEN regexp_full_match(COLUMNS('_(lenght|qty|g|cm)$'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(TRY_CAST(COLUMNS('_(lenght|qty|g|cm)$') AS DOUBLE))
            THEN TRY_CAST(COLUMNS('_(lenght|qty|g|cm)$') AS DOUBLE)
        END,
        (list_count([*COLUMNS(*)]) < 9)::INT AS product_has_missing_metadata
    FROM products_loaded
),
filled AS (
    SELECT
        product_id,
        product_category_name,
        coalesce(COLUMNS('_(lenght|qty|g|cm)$'), median(COLUMNS('_(lenght|qty|g|cm)$')) OVER ()),
        product_has_missing_metadata
    FROM numbers
)
SELECT
    filled.* EXCLUDE (product_has_missing_metadata),
    product_category_name_english,
    coalesce(product_category_name_english, product_category_name, 'unknown') AS product_category_name_clean,
    product_length_cm * product_height_cm * product_width_cm AS product_volume_cm3,
    product_has_missing_metadata
FROM filled
LEFT JOIN translation_loaded USING (product_category_name)

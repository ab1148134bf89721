-- Size and missing cells of the seven exports.
WITH exported (export_name, cells) AS (
    SELECT 'order_master', [UNPACK(COLUMNS(*)::VARCHAR)] FROM order_master
    UNION ALL SELECT 'delivered_orders', [UNPACK(COLUMNS(*)::VARCHAR)] FROM delivered_orders
    UNION ALL SELECT 'order_items_enriched', [UNPACK(COLUMNS(*)::VARCHAR)] FROM order_items_enriched
    UNION ALL SELECT 'customers_clean', [UNPACK(COLUMNS(*)::VARCHAR)] FROM customers_clean
    UNION ALL SELECT 'sellers_clean', [UNPACK(COLUMNS(*)::VARCHAR)] FROM sellers_clean
    UNION ALL SELECT 'products_clean', [UNPACK(COLUMNS(*)::VARCHAR)] FROM products_clean
    UNION ALL SELECT 'geo_lookup', [UNPACK(COLUMNS(*)::VARCHAR)] FROM geo_lookup
),
widths (export_name, column_count) AS (
    VALUES
        ('order_master', 50), ('delivered_orders', 50), ('order_items_enriched', 26), ('customers_clean', 9),
        ('sellers_clean', 8), ('products_clean', 13), ('geo_lookup', 5)
)
SELECT
    export_name,
    count(written.export_name) // column_count AS row_count,
    column_count,
    count(written.export_name) FILTER (coalesce(cell, '') IN (FROM missing_markers)) AS missing_cells
FROM widths
LEFT JOIN (SELECT export_name, unnest(cells) AS cell FROM exported) AS written USING (export_name)
GROUP BY export_name, column_count

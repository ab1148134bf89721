-- Every uncleaned row as a list of its cells.
SELECT 'orders' AS table_name, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM orders_scanned
UNION ALL SELECT 'customers', [UNPACK(COLUMNS(*)::VARCHAR)] FROM customers_scanned
UNION ALL SELECT 'geolocation', [UNPACK(COLUMNS(*)::VARCHAR)] FROM geolocation_scanned
UNION ALL SELECT 'order_items', [UNPACK(COLUMNS(*)::VARCHAR)] FROM order_items_scanned
UNION ALL SELECT 'payments', [UNPACK(COLUMNS(*)::VARCHAR)] FROM payments_scanned
UNION ALL SELECT 'reviews', [UNPACK(COLUMNS(*)::VARCHAR)] FROM reviews_scanned
UNION ALL SELECT 'products', [UNPACK(COLUMNS(*)::VARCHAR)] FROM products_scanned
UNION ALL SELECT 'sellers', [UNPACK(COLUMNS(*)::VARCHAR)] FROM sellers_scanned
UNION ALL SELECT 'translation', [UNPACK(COLUMNS(*)::VARCHAR)] FROM translation_scanned

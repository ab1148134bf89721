-- The raw table customers with null for NaN and missing markers.
SELECT CASE WHEN COLUMNS(*)::VARCHAR NOT IN (FROM missing_markers) THEN COLUMNS(*) END
FROM raw_customers

-- The size of each published table, and the orders that it covers.
SELECT export_name, row_count, column_count, coalesce(orders, 0)::BIGINT AS orders_covered
FROM published_totals

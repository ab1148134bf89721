-- The uncleaned columns of orders, reviews and products that have missing values.
SELECT
    table_name,
    column_name,
    count(*) - count(cell) AS missing_count,
    round_even(missing_count / count(*) * 100 * 1e2, 0) / 1e2 AS missing_pct
FROM (
    SELECT table_name, unnest(header) AS column_name, unnest(cells) AS cell
    FROM raw_headers
    JOIN scanned_rows USING (table_name)
    WHERE table_name IN ('orders', 'reviews', 'products')
)
GROUP BY table_name, column_name
HAVING missing_count > 0

-- Size, columns, missing cells and repeated rows of each uncleaned table.
SELECT
    table_name,
    count(cells) AS row_count,
    len(header)::INT AS column_count,
    array_to_string(header, ',') AS column_names,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS missing_cells,
    count(cells) - count(DISTINCT cells) AS duplicate_rows
FROM raw_headers
LEFT JOIN scanned_rows USING (table_name)
GROUP BY table_name, header

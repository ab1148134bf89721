-- Revenue by each line's own category, against the revenue credited to it by whole orders.
SELECT
    product_category_name_clean AS product_category,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    sum(line_value)::DOUBLE AS item_revenue,
    coalesce(max(credited.total_revenue), 0) AS credited_revenue,
    round(credited_revenue - item_revenue, 2) AS revenue_shift
FROM delivered_lines
LEFT JOIN kpi_by_category AS credited ON credited.product_category = product_category_name_clean
WHERE product_category_name_clean IS NOT NULL
GROUP BY product_category_name_clean

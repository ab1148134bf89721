-- The quartile fences of four measures, and the delivered orders outside them.
WITH fenced AS (
    SELECT
        *,
        quantile_cont(value, 0.25) OVER (PARTITION BY column_name) AS q1,
        quantile_cont(value, 0.75) OVER (PARTITION BY column_name) AS q3,
        q1 - 1.5 * (q3 - q1) AS low,
        q3 + 1.5 * (q3 - q1) AS high
    FROM unnest(['order_value', 'delivery_days', 'total_freight', 'item_count']) AS screened (column_name)
    LEFT JOIN delivered_measures USING (column_name)
)
SELECT
    column_name,
    round_even(low * 1e2, 0) / 1e2 AS iqr_lower,
    round_even(high * 1e2, 0) / 1e2 AS iqr_upper,
    count(*) FILTER (value NOT BETWEEN low AND high) AS outlier_count,
    round_even(outlier_count / nullif(count(order_id), 0) * 100 * 1e2, 0) / 1e2 AS outlier_pct
FROM fenced
GROUP BY column_name, low, high

-- The box plot of capped order values.
WITH judged AS (
    SELECT
        *,
        quantile_cont(value, 0.25) OVER () AS low,
        quantile_cont(value, 0.75) OVER () AS high,
        value BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low) AS is_inside
    FROM capped_order_values
)
SELECT
    max(cap) AS cap,
    max(low) AS q1,
    median(value) AS median,
    max(high) AS q3,
    least(min(value) FILTER (is_inside), q1) AS whisker_low,
    greatest(max(value) FILTER (is_inside), q3) AS whisker_high,
    count(*) FILTER (NOT is_inside) AS flier_count
FROM judged

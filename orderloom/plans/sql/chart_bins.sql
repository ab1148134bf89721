-- The equal-width bins of every histogram, each over the range of its own values.
WITH plotted (chart, series, bins, value) AS (
    SELECT 'order_value', 0, 60, value FROM capped_order_values
    UNION ALL
    SELECT 'delivery_days', 0, 60, least(delivery_days, 60) FROM delivered_orders WHERE delivery_days IS NOT NULL
    UNION ALL
    SELECT 'review_score', is_late_delivery, 20, review_score FROM delivered_orders
),
ranges AS (
    SELECT
        chart,
        series,
        bins,
        min(value) - if(min(value) = max(value), 0.5, 0) AS low,
        max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM plotted
    GROUP BY ALL
),
edges AS (
    SELECT
        *,
        low + (bin - 1) * ((high - low) / bins) AS bin_lower,
        if(bin = bins, high, low + bin * ((high - low) / bins)) AS bin_upper
    FROM (SELECT *, unnest(generate_series(1, bins))::INT AS bin FROM ranges)
)
SELECT edges.chart, edges.series, bin, bin_lower, bin_upper, count(value) AS order_count
FROM edges
LEFT JOIN plotted
    ON plotted.chart = edges.chart AND plotted.series = edges.series
    AND value >= bin_lower AND (value < bin_upper OR bin = edges.bins)
GROUP BY ALL

-- The histogram of delivery times capped at 60 days, beside their median and mean.
WITH capped AS (SELECT least(delivery_days, 60) AS days FROM delivered_orders WHERE delivery_days IS NOT NULL)
SELECT
    bin, bin_lower, bin_upper, order_count,
    (SELECT median(days) FROM capped) AS median_days,
    (SELECT avg(days) FROM capped) AS mean_days
FROM chart_bins
WHERE chart = 'delivery_days'

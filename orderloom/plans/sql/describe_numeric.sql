-- Count, mean, deviation, extremes and quartiles of the main measures.
SELECT column_name, value_count, round_even(COLUMNS(* EXCLUDE (column_name, value_count)) * 1e2, 0) / 1e2
FROM (
    SELECT
        column_name,
        count(value) AS value_count,
        avg(value) AS mean,
        stddev_samp(value) AS std,
        min(value) AS min,
        quantile_cont(value, 0.25) AS p25,
        quantile_cont(value, 0.5) AS p50,
        quantile_cont(value, 0.75) AS p75,
        max(value) AS max
    FROM unnest([
        'order_value', 'delivery_days', 'review_score', 'item_count', 'total_freight', 'payment_installments_max'
    ]) AS described (column_name)
    LEFT JOIN delivered_measures USING (column_name)
    GROUP BY column_name
)

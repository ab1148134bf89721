-- The correlation of every two measures over the delivered orders that have both.
SELECT
    x.column_name AS column_x,
    y.column_name AS column_y,
    CASE WHEN min(x.value) < max(x.value) AND min(y.value) < max(y.value) THEN corr(x.value, y.value) END AS r
FROM delivered_measures AS x
JOIN delivered_measures AS y USING (order_id)
WHERE x.value IS NOT NULL AND y.value IS NOT NULL
GROUP BY ALL

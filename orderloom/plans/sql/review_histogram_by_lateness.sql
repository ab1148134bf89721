-- The histograms of review scores for punctual and for late orders.
SELECT series AS is_late_delivery, bin, bin_lower, bin_upper, order_count
FROM chart_bins
WHERE chart = 'review_score'

-- The histogram of capped order values.
SELECT bin, bin_lower, bin_upper, order_count FROM chart_bins WHERE chart = 'order_value'

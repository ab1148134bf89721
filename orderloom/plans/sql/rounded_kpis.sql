-- The drill-down KPIs rounded to 4 places.
SELECT grain, month, state, product_category, order_count, round_even(COLUMNS('^(total|avg|late)_') * 1e4, 0) / 1e4
FROM kpi_drilldown_cube

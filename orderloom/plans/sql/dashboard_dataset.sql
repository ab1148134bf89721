-- Every order beside the KPIs of its purchase month.
SELECT master.*, COLUMNS('^(avg_(order|review|delivery)_.*|late_delivery_rate)$') AS 'month_\1'
FROM master_csv_reload AS master
LEFT JOIN kpi_monthly ON month = order_purchase_month

-- The delivered orders as their export reads.
SELECT * FROM master_csv_reload WHERE is_delivered = 1

-- The stored orders once every file has arrived.
SELECT * FROM orders_loaded

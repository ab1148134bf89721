-- The table order_items without exact repeats, cleaned.
SELECT
    trim(order_id, (FROM white_space)) AS order_id,
    order_item_id,
    trim(product_id, (FROM white_space)) AS product_id,
    trim(seller_id, (FROM white_space)) AS seller_id,
    try_strptime(trim(shipping_limit_date, (FROM white_space)), ['%x %X', '%xT%X', '%x']) AS shipping_limit_date,
    price,
    freight_value
FROM (SELECT DISTINCT * FROM order_items_scanned)

-- Order lines with their product and seller.
SELECT * REPLACE (price::DOUBLE AS price, freight_value::DOUBLE AS freight_value)
FROM order_items_loaded
LEFT JOIN products_clean USING (product_id)
LEFT JOIN sellers_clean USING (seller_id)

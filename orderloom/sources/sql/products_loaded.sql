-- The table products without exact repeats, cleaned.
SELECT
    trim(product_id, (FROM white_space)) AS product_id,
    trim(product_category_name, (FROM white_space)) AS product_category_name,
    trim(product_name_lenght, (FROM white_space)) AS product_name_lenght,
    trim(product_description_lenght, (FROM white_space)) AS product_description_lenght,
    trim(product_photos_qty, (FROM white_space)) AS product_photos_qty,
    trim(product_weight_g, (FROM white_space)) AS product_weight_g,
    trim(product_length_cm, (FROM white_space)) AS product_length_cm,
    trim(product_height_cm, (FROM white_space)) AS product_height_cm,
    trim(product_width_cm, (FROM white_space)) AS product_width_cm
FROM (SELECT DISTINCT * FROM products_scanned)

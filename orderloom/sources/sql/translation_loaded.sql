-- The table translation without exact repeats, cleaned.
SELECT
    trim(product_category_name, (FROM white_space)) AS product_category_name,
    trim(product_category_name_english, (FROM white_space)) AS product_category_name_english
FROM (SELECT DISTINCT * FROM translation_scanned)

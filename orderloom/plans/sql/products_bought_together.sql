-- Each product's five most frequent partners, from all pairs within delivered orders.
WITH contents AS (
    SELECT DISTINCT order_id, product_id
    FROM order_items_loaded SEMI JOIN delivered_orders USING (order_id)
    WHERE product_id IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM contents)
SELECT
    a.product_id,
    b.product_id AS partner_product_id,
    (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INT AS position,
    count(*) AS orders_together,
    count(*) / a.baskets AS confidence,
    confidence / (b.baskets / (SELECT count(DISTINCT order_id) FROM contents)) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id != b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
QUALIFY position <= 5

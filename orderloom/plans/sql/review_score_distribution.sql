-- Delivered orders per review score.
SELECT review_score, count(*) AS order_count FROM delivered_orders GROUP BY review_score

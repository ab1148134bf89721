-- The table reviews without exact repeats, cleaned.
SELECT
    trim(review_id, (FROM white_space)) AS review_id,
    trim(order_id, (FROM white_space)) AS order_id,
    review_score,
    trim(review_comment_title, (FROM white_space)) AS review_comment_title,
    trim(review_comment_message, (FROM white_space)) AS review_comment_message,
    try_strptime(trim(review_creation_date, (FROM white_space)), ['%x %X', '%xT%X', '%x']) AS review_creation_date,
    try_strptime(trim(review_answer_timestamp, (FROM white_space)), ['%x %X', '%xT%X', '%x'])
        AS review_answer_timestamp
FROM (SELECT DISTINCT * FROM reviews_scanned)

-- Reviews with placeholders for missing text.
SELECT
    * REPLACE (
        coalesce(review_comment_title, 'no_title') AS review_comment_title,
        coalesce(review_comment_message, 'no_comment') AS review_comment_message
    ),
    coalesce(review_comment_message <> 'no_comment', false)::INT AS review_has_comment
FROM reviews_loaded

SELECT
    order_id,
    review_id,
    s.as_smallint AS review_score,
    review_comment_message,
    a.as_time AS answered_at,
    count(*) OVER (PARTITION BY order_id) AS review_count
FROM (SELECT DISTINCT * FROM raw_order_reviews) r
JOIN readings s ON s.text = r.review_score
LEFT JOIN readings a ON a.text = r.review_answer_timestamp
WHERE order_id <> '' AND s.as_smallint BETWEEN 1 AND 5
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY a.as_time DESC, review_id, r.review_score, review_comment_title, review_comment_message
)

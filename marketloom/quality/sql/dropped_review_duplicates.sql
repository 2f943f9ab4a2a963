-- Each later line of a review id beside its first.
SELECT d.line_no, review_id, k.line_no AS kept_line_no, d.order_id IS NOT DISTINCT FROM k.order_id AS same_order,
       same_order
       AND d.review_score IS NOT DISTINCT FROM k.review_score
       AND d.review_comment_title IS NOT DISTINCT FROM k.review_comment_title
       AND d.review_comment_message IS NOT DISTINCT FROM k.review_comment_message
       AND d.review_creation_date IS NOT DISTINCT FROM k.review_creation_date
       AND d.review_answer_timestamp IS NOT DISTINCT FROM k.review_answer_timestamp AS identical
FROM typed_order_reviews d JOIN keyed_order_reviews k USING (review_id)
WHERE d.line_no > k.line_no

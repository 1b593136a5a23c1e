-- Cases with an id per label.
-- uses: comment_labels
SELECT label, count(case_id) AS case_count, row_number() OVER (ORDER BY label) AS sort_no
FROM cases JOIN comment_labels USING (row_no)
GROUP BY label

-- Precision and recall of the rules against the reviews.
-- uses: comment_verdicts
WITH judged AS (
    SELECT DISTINCT review_id, label AS given, reviewed_tag
    FROM comment_reviews JOIN comment_verdicts ON comment IS NOT DISTINCT FROM comment_text
    WHERE threshold_pct = 80 AND reviewed_tag IN list_append($tags, 'Other comments')
)
SELECT label, count(*) FILTER (given = label) AS rule_count,
    count(*) FILTER (reviewed_tag = label) AS reviewed_count,
    count(*) FILTER (given = reviewed_tag) AS agreed_count,
    agreed_count / nullif(rule_count, 0) AS rule_precision,
    agreed_count / nullif(reviewed_count, 0) AS rule_recall
FROM report_labels LEFT JOIN judged ON label IN (given, reviewed_tag)
GROUP BY label

-- Every case's label and the rule that gave it.
-- uses: comment_verdicts
SELECT row_no, label, rule_name
FROM cases JOIN comment_verdicts ON comment IS NOT DISTINCT FROM advisor_comments
WHERE threshold_pct = 80

-- Label counts under five thresholds, and the rows whose label differs from that at 80.
-- uses: comment_labels
WITH tried AS (
    SELECT threshold_pct, v.label, v.label <> l.label AS changed
    FROM cases JOIN comment_labels l USING (row_no)
    JOIN comment_verdicts v ON comment IS NOT DISTINCT FROM advisor_comments
)
SELECT threshold_pct, label, count(changed) AS row_count, count(*) FILTER (changed) AS changed_count
FROM (FROM report_labels, range(70, 95, 5) t(threshold_pct))
LEFT JOIN tried USING (threshold_pct, label)
GROUP BY 1, 2

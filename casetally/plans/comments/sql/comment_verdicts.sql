-- The label and rule of each distinct comment, under each threshold from 70 to 90 percent.
-- uses: probe_tag_pairs AS pairs, similarities
WITH closest AS (
    SELECT text, label AS tag, score FROM similarities JOIN report_labels USING (entry)
    QUALIFY row_number() OVER (PARTITION BY text ORDER BY score DESC, line_no) = 1
)
SELECT comment, threshold_pct,
    CASE WHEN tidy = '' THEN 'blank'
         WHEN by_prefix IS NOT NULL THEN 'prefix'
         WHEN by_token IS NOT NULL THEN 'token'
         WHEN score >= threshold_pct / 100 THEN if(contains(tidy, '#'), 'phrase', 'bare')
         ELSE 'other' END AS rule_name,
    CASE rule_name WHEN 'blank' THEN 'Blanks' WHEN 'other' THEN 'Other comments'
         ELSE coalesce(by_prefix, by_token, tag) END AS label
FROM comment_probes LEFT JOIN closest USING (text), range(70, 95, 5) t(threshold_pct)

-- Every distinct non-blank comment text, paired with every tag.
-- uses: report_labels
SELECT lower(trim(advisor_comments, $space)) AS text, entry, label, line_no, count(*) AS row_count
FROM cases, report_labels
WHERE text <> '' AND entry IS NOT NULL
GROUP BY ALL

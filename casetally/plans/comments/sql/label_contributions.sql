-- The comment report's table by category: a subtotal and each label's share, for every group.
-- uses: cases_as_read AS cases, resolutions_as_read AS resolutions
-- uses: comment_labels, case_category_groups
WITH parents AS (
    SELECT group_name, row_number() OVER (ORDER BY min(entry_no)) AS group_no
    FROM category_groups GROUP BY 1
), lines AS (
    SELECT group_name, group_no, line_no, label, (
        SELECT count(*) FROM comment_labels c JOIN case_category_groups USING (row_no)
        WHERE c.label = r.label AND category_group = group_name
    ) AS case_count
    FROM parents, report_labels r
)
SELECT *,
    printf('%.2f%%', case_count / greatest(sum(case_count) OVER (PARTITION BY group_no), 1) * 100)
        AS contribution
FROM lines
UNION ALL
SELECT group_name, group_no, 0, group_name, sum(case_count)::BIGINT, '' FROM lines GROUP BY 1, 2

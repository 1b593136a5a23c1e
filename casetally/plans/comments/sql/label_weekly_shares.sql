-- Each label's share per week and category group, beside that of the week before.
-- uses: comment_labels, case_category_groups, case_calendar
WITH shares AS (
    SELECT week_start, category_group, r.label, count(*) FILTER (c.label = r.label) AS case_count,
        case_count / count(*) AS share
    FROM comment_labels c JOIN case_category_groups USING (row_no)
    JOIN case_calendar USING (row_no), report_labels r
    WHERE week_start IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT s.*, p.share AS previous_share
FROM shares s
LEFT JOIN shares p
    ON p.category_group = s.category_group AND p.label = s.label AND p.week_start = s.week_start - 7
